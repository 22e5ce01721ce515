"""Model training and scoring jobs: forests, seasonal ARIMA, time-aware LSTM and the encoder model."""

from __future__ import annotations

import json
import zlib

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.gates import hurdle_gates, sigmoid
from pluvio.functions.timeparse import from_hour_index, hour_index
from pluvio.models.catalogue import catalogue_folder, fingerprint, refresh_models
from pluvio.models.direct import fit_steps, forecast_steps
from pluvio.models.forest import fit_forest, forest_metrics, load_forest, merge_equal_rows, save_forest, score
from pluvio.models.sarima import fit_sarima, forecast_sarima
from pluvio.models.tlstm_jobs import score_windows, tensors_to_heads, train_heads
from pluvio.operators.features import occurrence_label
from pluvio.operators.impute import forward_fill
from pluvio.operators.metrics import regression_metrics
from pluvio.operators.rollup import densify_hours
from pluvio.plans.checkpoints import latest_tensors
from pluvio.plans.common import city_panel, station_rainfall, variable_hourly
from pluvio.plans.features import ENCODER_COVARIATES, encoder_prep, lookback_windows, sequence_prep, tabular_prep
from pluvio.plans.profiling import VALID_RANGES
from pluvio.plans.series import HOLDOUT_START, station_tabular_features, univariate_prep, univariate_sides
from pluvio.plans.serving import SERVING_FEATURES
from pluvio.sources.logs import load_checkpoints
from pluvio.storage import checkpoint_root, run_folder

TABULAR_EXCLUDED = ("split", "ts", "target")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a 100-tree forest on the tabular training rows and score the test split.

    The model is stored with its ordered feature names and depth, together with
    its test metrics, then reloaded for scoring.
    """
    rows = tabular_prep(spark, tables_dir).checkpoint()
    features = [c for c in rows.columns if c not in TABULAR_EXCLUDED]
    model = fit_forest(rows.where(F.col("split") == "train"), features)
    test = rows.where(F.col("split") == "test")
    folder = run_folder(spark, "train_forest")
    scored = score(model, test, ["ts", "target"])
    save_forest(model, folder, features, forest_metrics(scored))
    out = score(load_forest(folder), test, ["ts", "target"])
    return out.select("ts", "target", "prediction")


STATION_FEATURES = ["rainfall", "rainfall_delta", "elapsed_time", "month", "hour"]


def multi_station_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest for next-hour rainfall across all stations; predictions for every test row.

    Rainfall cannot be negative, so predictions are floored at 0 (sentinel values in
    the training targets could otherwise pull a leaf below it).
    """
    rows = station_tabular_features(spark, tables_dir).checkpoint()
    train = merge_equal_rows(rows.where(F.col("split") == "train"), STATION_FEATURES).checkpoint()
    model = fit_forest(train, STATION_FEATURES, weight="weight")
    scored = score(model, rows.where(F.col("split") == "test"), ["station_id", "ts", "target"])
    return scored.select("station_id", "ts", "target", F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))


#: City-wide regressor of the stations' seasonal models.
STATION_REGRESSORS = ["relative_humidity"]


def station_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's hourly rainfall, split at the holdout start and filled per side, beside the city's relative humidity.

    Hours outside the valid range of their variable, such as those with a failed sensor, count as missing.
    """

    def valid(hourly: DataFrame, variable: str) -> DataFrame:
        return hourly.withColumn("value", F.when(F.col("value").between(*VALID_RANGES[variable]), F.col("value")))

    rain = univariate_sides(valid(station_rainfall(spark, tables_dir), "rainfall"), ["station_id"])
    city = variable_hourly(spark, tables_dir).where(F.col("variable") == "relative_humidity")
    humidity = univariate_sides(valid(city, "relative_humidity"), [])
    return rain.join(humidity.withColumnRenamed("value", "relative_humidity"), ["split", "ts"])


def current_station_models(spark: SparkSession, tables_dir: str, sides: DataFrame) -> DataFrame:
    """The lasting catalogue's models for these tables; only stations whose training rows have changed are fitted."""
    train = sides.where(F.col("split") == "train")
    seen = train.groupBy("station_id").agg(fingerprint("ts", F.round("value", 6), F.round("relative_humidity", 6)).alias("fingerprint"))

    def fit(due: DataFrame) -> DataFrame:
        return fit_sarima(train.join(due.select("station_id"), "station_id"), ["station_id"], regressors=STATION_REGRESSORS)

    models = refresh_models(spark, catalogue_folder(spark, "station-rainfall", tables_dir, HOLDOUT_START), ["station_id"], seen, fit)
    return fit(seen) if models is None else models.where("current").drop("current", "run", "fingerprint")


def sarimax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a seasonal ARIMA (1,1,1)(1,1,0,24) with the city's humidity as regressor to every station's training rainfall.

    Returns the stored models, one row per station. Later runs on the same tables find them.
    """
    return current_station_models(spark, tables_dir, station_sides(spark, tables_dir).checkpoint())


def sarimax_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every station's test span from the end of its training, with stored models and no refit.

    The humidity observed in the test span enters as regressor, so the forecasts tell how well the
    models explain rainfall once humidity is known; a live forecast has to bring forecast humidity.
    """
    sides = station_sides(spark, tables_dir).checkpoint()
    models = current_station_models(spark, tables_dir, sides)
    return forecast_sarima(models, sides.where(F.col("split") == "test"), ["station_id"], regressors=STATION_REGRESSORS)


def train_sarima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal ARIMA on the city's training rainfall, forecast over the whole holdout from one origin with 95% intervals.

    The fitted parameters are stored with order and training end, reloaded to
    forecast without refitting, and stored again with the holdout metrics.
    """
    sides = univariate_prep(spark, tables_dir).withColumn("variable", F.lit("rainfall")).checkpoint()
    folder = run_folder(spark, "train_sarima")
    fit_sarima(sides.where(F.col("split") == "train"), ["variable"]).write.parquet(f"{folder}/model")
    model = spark.read.parquet(f"{folder}/model")
    out = forecast_sarima(model, sides.where(F.col("split") == "test"), ["variable"]).checkpoint()
    metrics = regression_metrics(out, ["variable"], "prediction", "actual")
    model.join(metrics, "variable", "left").write.parquet(f"{folder}/model_with_metrics")
    return out.drop("variable")


HURDLE_HEADS = {"amount": "mse", "occurrence": "bce"}
TLSTM_EPOCHS = 100


def _run_id(name: str, tables_dir: str) -> int:
    return zlib.crc32(f"{name}:{tables_dir}".encode())


def train_tlstm_hurdle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the amount and occurrence heads on 24-hour windows, then gate them on the test windows.

    Both heads (hidden 64, dense 32, 100 epochs, batches of 1024) train on all
    train windows; weights are checkpointed every 10 epochs with sample-weighted
    train and validation losses and validation accuracy. The checkpoint folder
    follows from the windows and the settings, so a run that was stopped is taken
    up at the next epoch.
    """
    windows = sequence_prep(spark, tables_dir).checkpoint()
    folder = run_folder(spark, "train_tlstm_hurdle")
    content = windows.agg(F.count("*"), F.bit_xor(F.xxhash64("split", "ts", F.round("target", 3)))).first()
    store = f"{checkpoint_root(spark)}/pluvio/tlstm_hurdle/normalised-{TLSTM_EPOCHS}-{content[0]}-{content[1]}"
    params, history = train_heads(
        windows, HURDLE_HEADS, store, _run_id("train_tlstm_hurdle", tables_dir), "TLSTM_hurdle", epochs=TLSTM_EPOCHS
    )
    spark.createDataFrame([(h["epoch"], json.dumps(h)) for h in history], "epoch int, metrics string").write.mode("overwrite").parquet(
        f"{folder}/history"
    )
    test = windows.where(F.col("split") == "test")
    scored = score_windows(test, params, keep=["ts", "target", "occurrence"])
    probability = sigmoid("out_occurrence")
    hard, _ = hurdle_gates("out_amount", probability)
    return scored.select("ts", "target", "occurrence", F.col("out_amount").alias("amount"), probability.alias("probability"), hard.alias("prediction"))


def stored_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour windows of the 47 tabular features (elapsed time included), as the stored checkpoints expect."""
    rows = tabular_prep(spark, tables_dir).withColumn("occurrence", occurrence_label("target"))
    feats = [c for c in rows.columns if c not in ("split", "ts", "target", "occurrence")]
    return lookback_windows(rows, ["split"], feats)


def tlstm_score(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Score every 24-hour window with the latest checkpoint of one stored run: one row per window and head.

    Without ``run_id`` the run saved last is taken. A head named ``occurrence`` is a classifier
    (its output is a logit, reported with its probability); other heads regress the amount.
    """
    stored = load_checkpoints(spark, tables_dir).where(F.col("model").startswith("TLSTM"))
    if run_id is None:
        run_id = stored.agg(F.max_by("run_id", F.struct("saved_at", "run_id"))).first()[0]
    tensors = latest_tensors(stored.where(F.col("run_id") == run_id)).select("model", "tensor_name", "shape", "weights").collect()
    heads = tensors_to_heads(tensors, SERVING_FEATURES)
    scored = score_windows(stored_windows(spark, tables_dir), heads, keep=["split", "ts"])

    def result(head: str) -> F.Column:
        classifier = head == "occurrence"
        return F.struct(
            F.lit(head).alias("head"),
            F.lit("classifier" if classifier else "regressor").alias("kind"),
            F.col(f"out_{head}").alias("output"),
            (sigmoid(f"out_{head}") if classifier else F.lit(None).cast("double")).alias("probability"),
        )

    rows = scored.select("split", "ts", F.inline(F.array(*[result(h) for h in heads])))
    model = tensors[0]["model"]
    return rows.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(model).alias("model"), "head", "kind", "split", "ts", "output", "probability")


def train_exogenous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour rainfall from its own 24-hour history and covariate history, one step ahead on the test period.

    Encoder steps (scaled with training statistics) and the decoder's known calendar
    values feed a regularised linear regressor of the scaled target; predictions are
    inverted with the stored centre and scale.
    """
    samples = encoder_prep(spark, tables_dir)
    fields = ["time_idx", "month", "hour", "rainfall", *ENCODER_COVARIATES]
    enc = F.flatten(F.transform("encoder", lambda s: F.array(*[s[f].cast("double") for f in fields])))
    dec = F.flatten(F.transform("decoder", lambda s: F.array(s["month"].cast("double"), s["hour"].cast("double"))))
    rows = samples.select(
        "split",
        "ts",
        "actual",
        "center",
        "scale",
        array_to_vector(F.concat(enc, dec)).alias("features"),
        ((F.col("actual") - F.col("center")) / F.col("scale")).alias("label"),
    ).checkpoint()
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3, elasticNetParam=0.0, standardization=True).fit(
        rows.where(F.col("split") == "train")
    )
    scored = model.transform(rows.where(F.col("split") == "test"))
    return scored.select("ts", "actual", (F.col("prediction") * F.col("scale") + F.col("center")).alias("prediction"))


def holdout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the four models and tabulate their holdout MAE and RMSE side by side, each matched on time."""
    outputs = {
        "SARIMA": train_sarima(spark, tables_dir).select("ts", "actual", "prediction"),
        "TLSTM": train_tlstm_hurdle(spark, tables_dir).select("ts", F.col("target").cast("double").alias("actual"), "prediction"),
        "TimeXer": train_exogenous(spark, tables_dir).select("ts", "actual", "prediction"),
        "RandomForest": train_forest(spark, tables_dir).select("ts", F.col("target").alias("actual"), "prediction"),
    }
    parts = [df.withColumn("model", F.lit(name)) for name, df in outputs.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return regression_metrics(union, ["model"], "prediction", "actual").select("model", "n", "mae", "rmse")


def day_ahead_hours(panel: DataFrame, cutoff: str = HOLDOUT_START) -> DataFrame:
    """Complete panel rows on an hourly grid per side (``train`` up to ``cutoff``, then ``test``), holes filled from earlier rows of the side, and scaled by training rows alone.

    Values outside the valid range of their variable are moved to its edge, and no model learns from such
    rainfall as a target. ``actual`` is the rainfall as observed; ``center`` and ``scale`` undo its scaling.
    """
    columns = ["rainfall", *ENCODER_COVARIATES]
    side = F.when(F.col("ts") <= F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test")
    edged = [F.greatest(F.lit(low), F.least(F.lit(high), F.col(c))).alias(c) for c in columns for low, high in [VALID_RANGES[c]]]
    usable = (side == "test") | F.col("rainfall").between(*VALID_RANGES["rainfall"])
    complete = panel.dropna(subset=columns).select(side.alias("split"), hour_index("ts").alias("h"), usable.alias("observed"), F.col("rainfall").alias("actual"), *edged).checkpoint()
    moments = [m for c in columns for m in (F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"deviation_{c}"))]
    known = complete.where("split = 'train'").agg(*moments).first()
    filled = forward_fill(densify_hours(complete, ["split"], fill={"observed": False}), ["split"], "h", columns)
    scaled = [((F.col(c) - (known[f"mean_{c}"] or 0.0)) / (known[f"deviation_{c}"] or 1.0)).alias(c) for c in columns]
    scaling = [F.lit(float(known["mean_rainfall"] or 0.0)).alias("center"), F.lit(float(known["deviation_rainfall"] or 1.0)).alias("scale")]
    return filled.select("split", F.col("h").alias("idx"), "observed", "actual", *scaled, *scaling)


def exogenous_day_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rainfall 1 to 24 hours ahead from every hour of the holdout, from past rainfall and from covariates that count as forecast.

    The models, with the scaling they need, and the error of every step are stored beside the forecasts.
    """
    hours = day_ahead_hours(city_panel(spark, tables_dir)).checkpoint()
    folder, test = run_folder(spark, "exogenous_day_ahead"), hours.where("split = 'test'")
    scaling = hours.agg(F.first("center").alias("center"), F.first("scale").alias("scale")).first().asDict()
    fitted = fit_steps(hours.where("split = 'train'"), "rainfall", ENCODER_COVARIATES)
    fitted.withColumns({c: F.lit(v) for c, v in scaling.items()}).write.parquet(f"{folder}/models")
    models = spark.read.parquet(f"{folder}/models")
    found = forecast_steps(models, test, "rainfall", ENCODER_COVARIATES).join(test.select("idx", "actual", "center", "scale"), "idx")
    prediction = F.greatest(F.lit(0.0), F.col("prediction") * F.col("scale") + F.col("center")).alias("prediction")
    found = found.select(from_hour_index(F.col("idx") - F.col("step")).alias("origin"), "step", from_hour_index("idx").alias("ts"), "actual", prediction)
    found.write.parquet(f"{folder}/forecasts")
    stored = spark.read.parquet(f"{folder}/forecasts")
    regression_metrics(stored, ["step"], "prediction", "actual").write.parquet(f"{folder}/metrics")
    return stored
