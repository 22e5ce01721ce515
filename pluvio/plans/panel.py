"""Jobs over the wide hourly panel: cleaning, missingness, correlation and distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators.impute import forward_fill
from pluvio.operators.neighbours import fill_from_neighbours
from pluvio.operators.panel_stats import little_mcar as mcar_test, pair_histograms, pairwise_correlation
from pluvio.operators.quality import missing_points as holes, missingness_report as null_report
from pluvio.operators.rollup import hourly_means, wide_panel
from pluvio.plans.common import PANEL_CTE, VARIABLE_HOURLY_CTE, city_panel, rainfall_hourly
from pluvio.plans.profiling import VALID_RANGES
from pluvio.sources.readings import VARIABLES, load_readings, usable_readings
from pluvio.sources.tables import table_path


def _month_bucket() -> F.Column:
    return F.year("ts") * 12 + F.month("ts")


def _without_2016(panel: DataFrame) -> DataFrame:
    return panel.where(
        (F.col("ts") < F.lit("2016-01-01 00:00:00").cast("timestamp_ntz"))
        | (F.col("ts") >= F.lit("2017-01-01 00:00:00").cast("timestamp_ntz"))
    )


def filled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel without 2016, every column filled forward without limit.

    The fill runs per calendar month with a carry between months, so the whole
    panel is never one window partition.
    """
    return forward_fill(_without_2016(city_panel(spark, tables_dir)), [], "ts", list(VARIABLES), bucket=_month_bucket())


def _incomplete() -> F.Column:
    return F.greatest(*[F.col(c).isNull().cast("int") for c in VARIABLES]) == 1


def clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel without 2016, filled forward across holes, without the leading incomplete rows."""
    return filled_panel(spark, tables_dir).where(~_incomplete()).select("ts", *VARIABLES)


_FILLED_SQL = "WITH" + PANEL_CTE + """,
kept AS (SELECT * FROM panel WHERE ts < TIMESTAMP '2016-01-01' OR ts >= TIMESTAMP '2017-01-01'),
filled AS (
  SELECT ts,
    last_value(rainfall IGNORE NULLS) OVER w AS rainfall,
    last_value(air_temperature IGNORE NULLS) OVER w AS air_temperature,
    last_value(relative_humidity IGNORE NULLS) OVER w AS relative_humidity,
    last_value(wind_speed IGNORE NULLS) OVER w AS wind_speed,
    last_value(wind_direction IGNORE NULLS) OVER w AS wind_direction
  FROM kept WINDOW w AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CLEAN_PANEL_SQL = _FILLED_SQL + """
SELECT * FROM filled
WHERE rainfall IS NOT NULL AND air_temperature IS NOT NULL AND relative_humidity IS NOT NULL
  AND wind_speed IS NOT NULL AND wind_direction IS NOT NULL
"""


def dropped_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last hour that cleaning drops because a value is still missing after the fill."""
    dropped = filled_panel(spark, tables_dir).where(_incomplete())
    return dropped.agg(
        F.min("ts").alias("first_dropped"), F.max("ts").alias("last_dropped"), F.count(F.lit(1)).alias("n_dropped")
    )


DROPPED_WINDOW_SQL = _FILLED_SQL + """
SELECT min(ts) AS first_dropped, max(ts) AS last_dropped, count(*) AS n_dropped FROM filled
WHERE rainfall IS NULL OR air_temperature IS NULL OR relative_humidity IS NULL
  OR wind_speed IS NULL OR wind_direction IS NULL
"""


def missingness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent of missing hours per panel column, highest first."""
    return null_report(city_panel(spark, tables_dir), VARIABLES)


MISSINGNESS_REPORT_SQL = "WITH" + PANEL_CTE + """,
long AS (SELECT ts, unnest(['rainfall', 'air_temperature', 'relative_humidity', 'wind_speed', 'wind_direction']) AS "column", unnest([rainfall, air_temperature, relative_humidity, wind_speed, wind_direction]) AS v FROM panel)
SELECT "column", count(*) FILTER (WHERE v IS NULL) AS missing,
  CAST(round(count(*) FILTER (WHERE v IS NULL) * 100.0 / count(*), 2) AS DOUBLE) AS percent
FROM long GROUP BY "column" ORDER BY missing DESC, "column"
"""


def missing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every missing hour per panel column, marked at the column's minimum for plotting."""
    return holes(city_panel(spark, tables_dir), "ts", VARIABLES)


MISSING_POINTS_SQL = "WITH" + PANEL_CTE + """,
long AS (SELECT ts, unnest(['rainfall', 'air_temperature', 'relative_humidity', 'wind_speed', 'wind_direction']) AS "column", unnest([rainfall, air_temperature, relative_humidity, wind_speed, wind_direction]) AS v FROM panel),
floor AS (SELECT "column", coalesce(min(v), 0.0) AS marker FROM long GROUP BY 1)
SELECT "column", ts, marker FROM long JOIN floor USING ("column") WHERE v IS NULL
"""


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly rainfall, wet share and count by local month of year and hour of day."""
    rain = rainfall_hourly(spark, tables_dir).where(F.col("value").isNotNull())
    return rain.groupBy(F.month("ts").alias("month"), F.hour("ts").alias("hour")).agg(
        F.avg("value").alias("mean_rainfall"),
        F.avg((F.col("value") > 0).cast("double")).alias("wet_share"),
        F.count(F.lit(1)).alias("n"),
    )


SEASONAL_PROFILE_SQL = "WITH" + VARIABLE_HOURLY_CTE + """
SELECT CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour, avg(v) AS mean_rainfall,
  avg(CASE WHEN v > 0 THEN 1.0 ELSE 0.0 END) AS wet_share, count(*) AS n
FROM var_dense WHERE variable = 'rainfall' AND v IS NOT NULL GROUP BY ALL
"""


def _with_target(panel: DataFrame) -> DataFrame:
    return panel.withColumn("target", F.lead("rainfall").over(Window.orderBy("ts")))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of panel variables and the next-hour rainfall target."""
    return pairwise_correlation(_with_target(city_panel(spark, tables_dir)), [*VARIABLES, "target"])


CORRELATION_MATRIX_SQL = "WITH" + PANEL_CTE + """,
t AS (SELECT *, lead(rainfall) OVER (ORDER BY ts) AS target FROM panel),
cols AS (SELECT unnest(['rainfall', 'air_temperature', 'relative_humidity', 'wind_speed', 'wind_direction', 'target']) AS c),
long AS (SELECT ts, unnest(['rainfall', 'air_temperature', 'relative_humidity', 'wind_speed', 'wind_direction', 'target']) AS c, unnest([rainfall, air_temperature, relative_humidity, wind_speed, wind_direction, target]) AS v FROM t),
pairs AS (
  SELECT x.c AS a, y.c AS b, x.v AS va, y.v AS vb FROM long x JOIN long y USING (ts)
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL
)
SELECT a, b,
  CASE WHEN count(*) >= 2 AND var_samp(va) > 0 AND var_samp(vb) > 0 THEN (CASE WHEN a = b THEN 1.0 ELSE corr(va, vb) END) END AS corr,
  count(*) AS n
FROM pairs GROUP BY a, b
"""


def cross_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-correlation of each panel variable against next-hour rainfall for lags 0 to 24.

    Nulls count as 0; lag k pairs the variable k rows later with the target now.
    """
    max_lag = 24
    panel = _with_target(city_panel(spark, tables_dir))
    zeroed = panel.select("ts", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in [*VARIABLES, "target"]])
    moments = zeroed.agg(
        F.count(F.lit(1)).alias("N"),
        *[F.avg(c).alias(f"mean_{c}") for c in [*VARIABLES, "target"]],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in [*VARIABLES, "target"]],
    )
    w = Window.orderBy("ts")
    m = moments.first()
    n = m["N"]
    ybar, sdy = m["mean_target"], m["sd_target"]
    lagged = zeroed.select(
        *[((F.lead(F.col(v), k).over(w) - F.lit(m[f"mean_{v}"])) * (F.col("target") - F.lit(ybar))).alias(f"{v}__{k}") for v in VARIABLES for k in range(max_lag + 1)]
    )
    sums = lagged.agg(*[F.sum(f"{v}__{k}").alias(f"{v}__{k}") for v in VARIABLES for k in range(max_lag + 1)])
    rows = []
    for v in VARIABLES:
        sdx = m[f"sd_{v}"]
        for k in range(max_lag + 1):
            denom = F.lit(float((n - k) * sdx * sdy)) if sdx and sdy and n > k else None
            value = F.col(f"{v}__{k}") / denom if denom is not None else F.lit(None).cast("double")
            rows.append(F.struct(F.lit(v).alias("variable"), F.lit(k).alias("lag"), value.alias("ccf")))
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


CROSS_CORRELATION_SQL = "WITH" + PANEL_CTE + """,
t AS (
  SELECT row_number() OVER (ORDER BY ts) AS i, coalesce(rainfall, 0) AS rainfall, coalesce(air_temperature, 0) AS air_temperature,
    coalesce(relative_humidity, 0) AS relative_humidity, coalesce(wind_speed, 0) AS wind_speed,
    coalesce(wind_direction, 0) AS wind_direction, coalesce(lead(rainfall) OVER (ORDER BY ts), 0) AS target
  FROM panel
),
long AS (SELECT i, unnest(['rainfall', 'air_temperature', 'relative_humidity', 'wind_speed', 'wind_direction']) AS variable, unnest([rainfall, air_temperature, relative_humidity, wind_speed, wind_direction]) AS x FROM t),
mom AS (
  SELECT variable, count(*) AS N, avg(x) AS xbar, stddev_pop(x) AS sdx FROM long GROUP BY variable
),
ymom AS (SELECT avg(target) AS ybar, stddev_pop(target) AS sdy FROM t),
lags AS (SELECT unnest(range(0, 25)) AS lag)
SELECT l.variable, CAST(lags.lag AS INTEGER) AS lag,
  CASE WHEN m.sdx > 0 AND ymom.sdy > 0 THEN
    sum((l.x - m.xbar) * (t.target - ymom.ybar)) / ((m.N - lags.lag) * m.sdx * ymom.sdy) END AS ccf
FROM lags JOIN t ON true JOIN long l ON l.i = t.i + lags.lag JOIN mom m ON m.variable = l.variable CROSS JOIN ymom
GROUP BY l.variable, lags.lag, m.sdx, m.xbar, m.N, ymom.sdy, ymom.ybar
"""


def pair_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint and marginal 20-bin histograms of every pair of panel variables over complete rows."""
    complete = city_panel(spark, tables_dir).dropna(subset=list(VARIABLES))
    return pair_histograms(complete, VARIABLES, 20)


PAIR_DISTRIBUTIONS_SQL = "WITH" + PANEL_CTE + """,
complete AS (SELECT * FROM panel WHERE rainfall IS NOT NULL AND air_temperature IS NOT NULL
  AND relative_humidity IS NOT NULL AND wind_speed IS NOT NULL AND wind_direction IS NOT NULL),
long AS (
  SELECT ts, unnest(['rainfall', 'air_temperature', 'relative_humidity', 'wind_speed', 'wind_direction']) AS c, unnest([rainfall, air_temperature, relative_humidity, wind_speed, wind_direction]) AS v FROM complete
),
bounds AS (SELECT c, min(v) AS lo, max(v) AS hi FROM long GROUP BY c),
binned AS (
  SELECT ts, c, CAST(CASE WHEN hi = lo THEN 0 ELSE least(19, floor(20 * (v - lo) / (hi - lo))) END AS INTEGER) AS bin
  FROM long JOIN bounds USING (c)
)
SELECT x.c AS a, y.c AS b, x.bin AS bin_a, y.bin AS bin_b, count(*) AS count
FROM binned x JOIN binned y ON x.ts = y.ts AND x.c <= y.c GROUP BY ALL
"""


def little_mcar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Little's test that the panel's missing values are missing completely at random."""
    return mcar_test(city_panel(spark, tables_dir), VARIABLES)


def station_missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Little's test for every station's hours, to tell where imputation has to reckon with weather that stops sensors."""
    hours = hourly_means(usable_readings(load_readings(spark, tables_dir)), ["station_id", "variable"]).withColumnRenamed("h", "ts")
    hours = wide_panel(hours, VARIABLES, ["station_id"])
    return mcar_test(hours, VARIABLES, ["station_id"])


def station_full_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full hourly panel for every registered station, with missing and faulty readings replaced by those of the nearest station."""
    usable = usable_readings(load_readings(spark, tables_dir))
    valid = [(F.col("variable") == v) & F.col("value").between(*VALID_RANGES[v]) for v in VARIABLES]
    own = hourly_means(usable.where(reduce(lambda a, b: a | b, valid)), ["station_id", "variable"])
    return fill_from_neighbours(own, spark.read.parquet(table_path(tables_dir, "stations")), VARIABLES)
