"""Evaluation and serving of logged forecasts against the observed hourly rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.gates import hurdle_gates, sigmoid
from pluvio.functions.timeparse import from_hour_index, utc_to_local
from pluvio.operators.metrics import occurrence_metrics as occurrence_scores, regression_metrics
from pluvio.operators.rollup import hourly_means
from pluvio.plans.common import STATION_HOURLY_CTE
from pluvio.sources.logs import load_forecast_log
from pluvio.sources.readings import load_readings, usable_readings


def observed_rainfall(spark: SparkSession, tables_dir: str, targets: DataFrame, hours_before: int = 0) -> DataFrame:
    """Hourly rainfall of every station at the hours it has a value: ``station_id, ts, actual``.

    Only readings from ``hours_before`` the first to the last hour of ``target_local`` in
    ``targets`` are rolled up.
    """
    first, last = targets.agg(F.min("target_local"), F.max("target_local")).first()
    raw = load_readings(spark, tables_dir).where(F.col("variable") == "rainfall")
    since = F.lit(first).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(hours_before))
    until = F.lit(last).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(1))
    hours = hourly_means(usable_readings(raw).where((F.col("ts") >= since) & (F.col("ts") < until)), ["station_id"])
    return hours.select("station_id", from_hour_index("h").alias("ts"), F.col("value").alias("actual"))


def counted_forecasts(log: DataFrame) -> DataFrame:
    """Successful forecasts with a number, model in lower case, the earliest of each retry group.

    Retries repeat (station, model, target, horizon) with a later ``issued_at``; the
    earliest counts (ties by lowest id). ``target_local`` is the local target hour.
    """
    ok = log.where(
        (F.col("status") == "success") & F.col("predicted_mm").isNotNull() & ~F.isnan("predicted_mm")
    ).withColumn("model", F.lower("model"))
    first = ok.groupBy("station_id", "model", "target_ts", "horizon").agg(
        F.min_by(F.struct(*[c for c in ok.columns if c not in ("station_id", "model", "target_ts", "horizon")]), F.struct("issued_at", "forecast_id")).alias("f")
    )
    return first.select("station_id", "model", "target_ts", "horizon", "f.*").withColumn("target_local", utc_to_local("target_ts"))


def paired_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted forecasts joined on time (never position) with the observed rainfall at their target hour."""
    f = counted_forecasts(load_forecast_log(spark, tables_dir))
    actual = observed_rainfall(spark, tables_dir, f).withColumnRenamed("ts", "target_local")
    return f.join(actual, ["station_id", "target_local"])


_COUNTED_SQL = "WITH" + STATION_HOURLY_CTE + """,
ok AS (
  SELECT * EXCLUDE (model), lower(model) AS model FROM forecast_log
  WHERE status = 'success' AND predicted_mm IS NOT NULL AND NOT isnan(predicted_mm)
),
counted AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY station_id, model, target_ts, horizon ORDER BY issued_at, forecast_id) = 1
),
paired AS (
  SELECT c.*, CAST(timezone('UTC', c.target_ts) AS TIMESTAMP) + INTERVAL 8 HOUR AS target_local, s.value AS actual
  FROM counted c JOIN station_hourly s
    ON s.station_id = c.station_id AND s.variable = 'rainfall'
   AND s.ts = CAST(timezone('UTC', c.target_ts) AS TIMESTAMP) + INTERVAL 8 HOUR
  WHERE s.value IS NOT NULL
)"""


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted forecast with the observed hourly rainfall at its target hour and the absolute error."""
    p = paired_forecasts(spark, tables_dir)
    return p.select(
        "forecast_id",
        "station_id",
        "model",
        "target_local",
        "horizon",
        "predicted_mm",
        "actual",
        F.abs(F.col("predicted_mm") - F.col("actual")).alias("abs_error"),
    )


FORECAST_VS_ACTUAL_SQL = _COUNTED_SQL + """
SELECT forecast_id, station_id, model, target_local, horizon, predicted_mm, actual, abs(predicted_mm - actual) AS abs_error
FROM paired
"""


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE, MSE and R squared of served forecasts per model."""
    return regression_metrics(paired_forecasts(spark, tables_dir), ["model"], "predicted_mm", "actual").select(
        "model", "n", "mae", "mse", "rmse", "r2"
    )


FORECAST_ACCURACY_SQL = _COUNTED_SQL + """
SELECT model, count(*) AS n, avg(abs(predicted_mm - actual)) AS mae,
  avg((predicted_mm - actual) * (predicted_mm - actual)) AS mse,
  sqrt(avg((predicted_mm - actual) * (predicted_mm - actual))) AS rmse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - sum((predicted_mm - actual) * (predicted_mm - actual)) / (var_pop(actual) * count(*)) END AS r2
FROM paired GROUP BY model
"""


def horizon_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and 95% interval coverage of multi-step seasonal-model forecasts by hours ahead."""
    p = paired_forecasts(spark, tables_dir).where(F.col("model") == "sarima")
    err = F.col("predicted_mm") - F.col("actual")
    covered = F.coalesce((F.col("lower_mm") <= F.col("actual")) & (F.col("actual") <= F.col("upper_mm")), F.lit(False))
    return p.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(covered.cast("double")).alias("coverage"),
    )


HORIZON_METRICS_SQL = _COUNTED_SQL + """
SELECT horizon, count(*) AS n, avg(abs(predicted_mm - actual)) AS mae,
  sqrt(avg((predicted_mm - actual) * (predicted_mm - actual))) AS rmse,
  avg(CASE WHEN lower_mm <= actual AND actual <= upper_mm THEN 1.0 ELSE 0.0 END) AS coverage
FROM paired WHERE model = 'sarima' GROUP BY horizon
"""


def occurrence_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean binary cross-entropy of the sequence model's rain/no-rain logits."""
    p = paired_forecasts(spark, tables_dir).where((F.col("model") == "tlstm") & F.col("occurrence_logit").isNotNull())
    labelled = p.withColumn("y", (F.col("actual") > 0).cast("int"))
    return occurrence_scores(labelled, [], "occurrence_logit", "y")


OCCURRENCE_METRICS_SQL = _COUNTED_SQL + """,
lab AS (SELECT occurrence_logit AS z, CASE WHEN actual > 0 THEN 1 ELSE 0 END AS y FROM paired
  WHERE model = 'tlstm' AND occurrence_logit IS NOT NULL)
SELECT count(*) AS n, avg(CASE WHEN (1 / (1 + exp(-z)) > 0.5)::INT = y THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS bce
FROM lab
"""


def hurdle_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate logged amount forecasts by their occurrence probability: hard for evaluation, soft for serving."""
    log = load_forecast_log(spark, tables_dir)
    rows = log.where((F.lower("model") == "tlstm") & F.col("predicted_mm").isNotNull() & F.col("occurrence_logit").isNotNull())
    hard, soft = hurdle_gates("predicted_mm", sigmoid("occurrence_logit"))
    return rows.select("forecast_id", sigmoid("occurrence_logit").alias("p"), hard.alias("hard"), soft.alias("soft"))


HURDLE_GATE_SQL = """
WITH g AS (
  SELECT forecast_id, 1 / (1 + exp(-occurrence_logit)) AS p, predicted_mm AS a FROM forecast_log
  WHERE lower(model) = 'tlstm' AND predicted_mm IS NOT NULL AND occurrence_logit IS NOT NULL
)
SELECT forecast_id, p,
  CASE WHEN isnan(a) THEN NULL WHEN p > 0.5 THEN greatest(a, 0) ELSE 0.0 END AS hard,
  CASE WHEN isnan(a) THEN NULL ELSE greatest(a * p, 0) END AS soft
FROM g
"""


HISTORY_HOURS = 48


def _latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = load_forecast_log(spark, tables_dir)
    latest = log.groupBy("station_id").agg(F.max_by(F.struct(*log.columns), F.struct("issued_at", "forecast_id")).alias("f"))
    return latest.select("f.*").withColumn("target_local", utc_to_local("target_ts"))


def _history(spark: SparkSession, tables_dir: str, latest: DataFrame) -> DataFrame:
    """Observed rainfall of each station in the 48 hours before its latest target hour."""
    actual = observed_rainfall(spark, tables_dir, latest, HISTORY_HOURS)
    win = latest.select("station_id", "target_local")
    joined = actual.join(win, "station_id")
    return joined.where(
        (F.col("ts") < F.col("target_local")) & (F.col("ts") >= F.col("target_local") - F.make_dt_interval(F.lit(0), F.lit(HISTORY_HOURS)))
    ).select("station_id", "ts", F.col("actual").alias("rainfall"))


def forecast_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One serving record per station: latest forecast rounded to 3 decimals, status and recent rainfall history."""
    latest = _latest_forecasts(spark, tables_dir)
    hist = _history(spark, tables_dir, latest).groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "rainfall"))).alias("h")
    )
    out = latest.join(hist, "station_id", "left")
    history = F.transform(
        F.coalesce(F.col("h"), F.array().cast("array<struct<ts:timestamp_ntz,rainfall:double>>")),
        lambda e: F.struct(F.date_format(e["ts"], "yyyy-MM-dd HH:mm:ss").alias("timestamp"), e["rainfall"].alias("rainfall")),
    )
    return out.select(
        "station_id",
        "forecast_id",
        F.bround("predicted_mm", 3).alias("predicted_rainfall_mm"),
        "status",
        history.alias("rainfall_history"),
    )


_LATEST_SQL = "WITH" + STATION_HOURLY_CTE + """,
latest AS (
  SELECT *, CAST(timezone('UTC', target_ts) AS TIMESTAMP) + INTERVAL 8 HOUR AS target_local FROM forecast_log
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY issued_at DESC, forecast_id DESC) = 1
),
hist AS (
  SELECT l.station_id, s.ts, s.value AS rainfall FROM latest l JOIN station_hourly s
    ON s.station_id = l.station_id AND s.variable = 'rainfall' AND s.value IS NOT NULL
   AND s.ts < l.target_local AND s.ts >= l.target_local - INTERVAL 48 HOUR
)"""

FORECAST_RECORDS_SQL = _LATEST_SQL + """
SELECT l.station_id, l.forecast_id, round_even(l.predicted_mm, 3) AS predicted_rainfall_mm, l.status,
  coalesce(list({'timestamp': strftime(h.ts, '%Y-%m-%d %H:%M:%S'), 'rainfall': h.rainfall} ORDER BY h.ts)
    FILTER (WHERE h.ts IS NOT NULL), []) AS rainfall_history
FROM latest l LEFT JOIN hist h USING (station_id)
GROUP BY l.station_id, l.forecast_id, l.predicted_mm, l.status
"""


def forecast_history_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard rows: each station's last four observed hours and its latest prediction an hour after them."""
    latest = _latest_forecasts(spark, tables_dir).where(F.col("status") == "success")
    hist = _history(spark, tables_dir, latest)
    last_seen = hist.groupBy("station_id").agg(F.max("ts").alias("last_ts"))
    predicted = latest.join(last_seen, "station_id", "left").select(
        "station_id",
        F.coalesce(F.col("last_ts") + F.make_dt_interval(F.lit(0), F.lit(1)), F.col("target_local")).alias("ts"),
        F.bround("predicted_mm", 3).alias("rainfall"),
        F.lit("Predicted").alias("source"),
    )
    rows = hist.select("station_id", "ts", "rainfall", F.lit("Actual").alias("source")).unionByName(predicted)
    w = Window.partitionBy("station_id").orderBy(F.col("ts").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 5).drop("_rn")


FORECAST_HISTORY_VIEW_SQL = _LATEST_SQL + """,
ok AS (SELECT * FROM latest WHERE status = 'success'),
h2 AS (SELECT h.* FROM hist h JOIN ok USING (station_id)),
pred AS (
  SELECT ok.station_id, coalesce(max(h2.ts) + INTERVAL 1 HOUR, any_value(ok.target_local)) AS ts,
    round_even(any_value(ok.predicted_mm), 3) AS rainfall, 'Predicted' AS source
  FROM ok LEFT JOIN h2 USING (station_id) GROUP BY ok.station_id
),
rows AS (SELECT station_id, ts, rainfall, 'Actual' AS source FROM h2 UNION ALL SELECT * FROM pred)
SELECT station_id, ts, rainfall, source FROM rows
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) <= 5
"""
