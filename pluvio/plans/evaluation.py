"""How well simple methods do on what is already known: hidden hours, past days and served forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.timeparse import from_hour_index, hour_index
from pluvio.operators.metrics import regression_metrics
from pluvio.operators.rollup import hourly_means, spread_by
from pluvio.plans.common import STATION_HOURLY_CTE
from pluvio.plans.forecasts import counted_forecasts, observed_rainfall
from pluvio.plans.profiling import VALID_RANGES
from pluvio.plans.series import HOLDOUT_START, SERIES_KEYS
from pluvio.sources.logs import load_forecast_log
from pluvio.sources.readings import load_readings, usable_readings
from pluvio.storage import run_folder

Z95 = 1.959963984540054


def _observed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_means(usable_readings(load_readings(spark, tables_dir)), SERIES_KEYS).select(*SERIES_KEYS, "h", "value")


def imputation_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of both gap fillings per station series: every known hour is hidden in turn and estimated from earlier ones.

    Hours without any value in the 24 hours before them are left out for both methods, as the
    trailing mean cannot estimate them.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy("h")
    estimates = _observed_hours(spark, tables_dir).select(
        *SERIES_KEYS, "value", F.lag("value").over(series).alias("ffill"), F.avg("value").over(series.rangeBetween(-23, -1)).alias("rolling_mean")
    )
    long = estimates.where(F.col("rolling_mean").isNotNull()).unpivot([*SERIES_KEYS, "value"], ["ffill", "rolling_mean"], "method", "estimate")
    return regression_metrics(long, [*SERIES_KEYS, "method"], "estimate", "value").select(*SERIES_KEYS, "method", "n", "mae", "rmse")


IMPUTATION_COMPARISON_SQL = "WITH" + STATION_HOURLY_CTE + """,
hidden AS (
  SELECT station_id, variable, value,
    last_value(value IGNORE NULLS) OVER (PARTITION BY station_id, variable ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f,
    avg(value) OVER (PARTITION BY station_id, variable ORDER BY ts RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS m
  FROM station_hourly
),
long AS (
  SELECT station_id, variable, 'ffill' AS method, f - value AS err FROM hidden WHERE value IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL
  UNION ALL
  SELECT station_id, variable, 'rolling_mean', m - value FROM hidden WHERE value IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL
)
SELECT station_id, variable, method, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse FROM long GROUP BY ALL
"""


def day_ahead_forecasts(hours: DataFrame) -> DataFrame:
    """Every observed hour beside its forecast from the midnight before: ``origin, ts, actual, prediction, lower, upper``.

    ``hours`` holds ``station_id, variable, h, value`` at observed hours. The forecast is the mean of
    the last 24 observed hours before midnight plus the usual distance from it at that hour of
    the day, over the last 28 days with a value. The interval follows from the errors of the same
    forecast on earlier days. Values outside the valid range of their variable teach nothing. Hours
    of series with fewer than 24 observed hours before midnight are left out.
    """
    ranges = F.create_map(*[F.lit(x) for v, (lo, hi) in VALID_RANGES.items() for x in (v, F.array(F.lit(lo), F.lit(hi)))])
    bounds = ranges[F.col("variable")]
    hours = spread_by(hours, *SERIES_KEYS).withColumn("day", F.floor(F.col("h") / 24)).withColumn(
        "valid", F.when(bounds.isNull() | F.col("value").between(bounds[0], bounds[1]), F.col("value"))
    )
    before = Window.partitionBy(*SERIES_KEYS).orderBy("h").rowsBetween(-24, -1)
    midnight = Window.partitionBy(*SERIES_KEYS, "day").orderBy("h")
    same_hour = Window.partitionBy(*SERIES_KEYS, F.col("h") % 24).orderBy("h").rowsBetween(-28, -1)
    recent = F.struct(
        F.count("value").over(before).alias("n"),
        F.coalesce(F.avg("valid").over(before), F.avg("value").over(before)).alias("level"),
        F.coalesce(F.stddev_pop("valid").over(before), F.lit(0.0)).alias("spread"),
    )
    levels = hours.withColumn("recent", recent).withColumn("recent", F.first("recent").over(midnight)).where("recent.n = 24")
    usual = F.coalesce(F.avg(F.col("valid") - F.col("recent.level")).over(same_hour), F.lit(0.0))
    predicted = levels.withColumn("prediction", F.col("recent.level") + usual)
    error = F.col("valid") - F.col("prediction")
    margin = F.lit(Z95) * F.coalesce(F.sqrt(F.avg(error * error).over(same_hour)), F.col("recent.spread"))
    return predicted.withColumn("margin", margin).select(
        *SERIES_KEYS,
        from_hour_index(F.col("day") * 24).alias("origin"),
        from_hour_index("h").alias("ts"),
        F.col("value").alias("actual"),
        "prediction",
        (F.col("prediction") - F.col("margin")).alias("lower"),
        (F.col("prediction") + F.col("margin")).alias("upper"),
    )


def day_ahead_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the next 24 hours at every midnight of the holdout, for every station series, beside what was observed.

    MAE, RMSE and interval coverage per variable and hours ahead are stored next to the forecasts.
    """
    folder = run_folder(spark, "day_ahead_backtest")
    forecasts = day_ahead_forecasts(_observed_hours(spark, tables_dir)).where(F.col("ts") >= F.lit(HOLDOUT_START).cast("timestamp_ntz"))
    forecasts.write.parquet(f"{folder}/forecasts")
    stored = spark.read.parquet(f"{folder}/forecasts")
    error = F.col("prediction") - F.col("actual")
    stored.groupBy("variable", (hour_index("ts") - hour_index("origin") + 1).alias("hours_ahead")).agg(
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")).alias("coverage"),
    ).write.parquet(f"{folder}/metrics")
    return stored


def stacked_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rainfall forecast per station and holdout hour from all models that served one, weighted by their past errors.

    Of a model's forecasts for an hour the one made with the fewest hours ahead is used. A model's weight is the
    inverse of its mean squared error before the holdout; a model without a past gets the mean weight. Weights and
    the errors of each model beside those of the combination are stored.
    """
    folder = run_folder(spark, "stacked_forecast")
    served = counted_forecasts(load_forecast_log(spark, tables_dir))
    members = served.groupBy("station_id", "target_local", "model").agg(F.min_by("predicted_mm", "horizon").alias("predicted_mm"))
    observed = observed_rainfall(spark, tables_dir, served).withColumnRenamed("ts", "target_local")
    rows = members.join(observed, ["station_id", "target_local"], "left").checkpoint()

    start = F.lit(HOLDOUT_START).cast("timestamp_ntz")
    past = rows.where((F.col("target_local") < start) & F.col("actual").between(*VALID_RANGES["rainfall"]))
    errors = regression_metrics(past, ["model"], "predicted_mm", "actual").select("model", (1 / (F.col("mse") + 1e-6)).alias("learned"))
    every = rows.select("model").distinct().join(errors, "model", "left")
    weight = F.coalesce("learned", F.avg("learned").over(Window.partitionBy()), F.lit(1.0))
    every.select("model", weight.alias("weight")).write.parquet(f"{folder}/weights")

    holdout = rows.where(F.col("target_local") >= start).join(spark.read.parquet(f"{folder}/weights"), "model")
    mean = F.sum(F.col("weight") * F.col("predicted_mm")) / F.sum("weight")
    combined = holdout.groupBy("station_id", "target_local").agg(
        F.count("*").cast("int").alias("n_models"),
        F.min("predicted_mm").alias("lowest"),
        F.max("predicted_mm").alias("highest"),
        F.first("actual").alias("actual"),
        F.greatest(F.min("predicted_mm"), F.least(F.max("predicted_mm"), mean)).alias("prediction"),
    )
    combined.write.parquet(f"{folder}/forecasts")
    stored = spark.read.parquet(f"{folder}/forecasts")
    pairs = holdout.join(stored.select("station_id", "target_local", "prediction"), ["station_id", "target_local"])
    both = pairs.unpivot(["model", "actual"], ["predicted_mm", "prediction"], "forecast", "value")
    regression_metrics(both, ["model", "forecast"], "value", "actual").write.parquet(f"{folder}/metrics")
    return stored
