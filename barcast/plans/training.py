"""Training jobs: typed history, labelled examples, split, per-symbol fits,
saved model tables and backtests of registry models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast import schemas
from barcast.operators import elastic_net, history, scoring
from barcast.operators.ordered import rows_after
from barcast.plans import bar_topic
from barcast.plans.forecasting import latest_models
from barcast.session import new_run_dir
from barcast.sources import tables
from barcast.sources.broadcast import join_small
from barcast.sources.models import read_model_directories, write_model_directories, write_model_table

DEFAULT_SEED = 42
FEATURES = schemas.FEATURES
# Penalties to choose from (regParam, elasticNetParam), the standard one first.
PENALTIES = ((0.3, 0.8), (0.3, 0.0), (0.03, 0.8), (0.03, 0.0), (0.003, 0.8), (0.003, 0.0))


def parse_history_csv(spark: SparkSession, tables_dir: str, source_tz: str = "UTC") -> DataFrame:
    """History lines typed with the fixed schema (times as wall time of
    ``source_tz``); repeated lines stay."""
    lines = tables.read_table(spark, tables_dir, tables.PRICE_HISTORY)
    return history.type_history(lines, source_tz)


def label_previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples labelled with the previous bar's close: a look-back label,
    not a forecast target, kept so models trained that way can be rebuilt
    and compared."""
    return history.label_examples(parse_history_csv(spark, tables_dir), "previous") \
        .select(*history.EXAMPLE_COLUMNS)


def label_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples labelled with the next bar's close: the forecasting target."""
    return history.label_examples(parse_history_csv(spark, tables_dir), "next") \
        .select(*history.EXAMPLE_COLUMNS)


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each example with ``is_test``: about 20% held out, repeatably per seed."""
    examples = label_previous_close(spark, tables_dir)
    return examples.select("line_id", "symbol", "time_s",
                           history.split_flag(seed, F.col("symbol"), F.col("time_s")).alias("is_test"))


def fit_examples(examples: DataFrame, features=FEATURES, label: str = "label") -> DataFrame:
    """Exact elastic-net optimum per symbol on all given examples."""
    moments = examples.groupBy("symbol").agg(*elastic_net.moment_columns(features, label))
    return elastic_net.fit_from_moments(moments, features)


def fit_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact elastic-net optimum for every symbol at once on all of its
    previous-close examples (regParam 0.3, elasticNetParam 0.8)."""
    fitted = fit_examples(label_previous_close(spark, tables_dir))
    return fitted.select("symbol", "n", "intercept", "coefficients", "objective")


def train_split_models(examples: DataFrame, seed: int = DEFAULT_SEED,
                       features=FEATURES, label: str = "label") -> DataFrame:
    """Split, fit on the train side and measure RMSE on the test side, for
    every symbol in one aggregation pass.

    Both sides' moments come from the same grouped aggregate; the test RMSE
    follows from the test moments and the fitted coefficients, so no second
    scan or model join is needed. Symbols with fewer than 2 train rows are
    left out.
    """
    flagged = examples.withColumn("_test", history.split_flag(seed, F.col("symbol"), F.col("time_s")))
    moments = flagged.groupBy("symbol").agg(
        *elastic_net.moment_columns(features, label, ~F.col("_test")),
        *elastic_net.moment_columns(features, label, F.col("_test"), prefix="test_"))
    fitted = elastic_net.fit_from_moments(moments, features, with_test=True)
    return fitted.select("symbol", "intercept", "coefficients",
                         F.col("n").alias("n_train"), "n_test", "rmse")


def _train_and_save(spark: SparkSession, examples: DataFrame, model_path: str | None,
                    overwrite: bool, seed: int) -> DataFrame:
    model_path = model_path or f"{new_run_dir(spark, 'models')}/models"
    models = train_split_models(examples, seed)
    write_model_table(models, model_path, overwrite)
    return spark.read.parquet(model_path).select(*[f.name for f in schemas.MODEL_TABLE.fields])


def train_symbol_models(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                        overwrite: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit one elastic-net model per symbol on the train side of its
    previous-close examples, report test RMSE, save the model table.

    Saving onto existing models fails unless ``overwrite`` is set.
    """
    return _train_and_save(spark, label_previous_close(spark, tables_dir), model_path, overwrite, seed)


def train_symbol_models_mllib(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                              overwrite: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """As :func:`train_symbol_models`, with each model also saved as a directory
    ``<symbol>model`` that Spark's ``LinearRegressionModel`` loads.

    The table is saved at ``<model_path>/table``, the directories beside it. Intercept
    and coefficients are returned as read back from the directories.
    """
    model_path = model_path or f"{new_run_dir(spark, 'models')}/models"
    report = train_symbol_models(spark, tables_dir, f"{model_path}/table", overwrite, seed)
    write_model_directories(report.where(F.col("symbol").isNotNull()), model_path, overwrite)
    saved = read_model_directories(spark, model_path)
    return saved.join(report.drop("intercept", "coefficients"), "symbol")


def tune_symbol_models(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                       overwrite: bool = False, min_examples: int = 10) -> DataFrame:
    """Choose each symbol's penalty by its error on the newest fifth of its next-close
    examples, as one fixed penalty flattens the forecasts of cheap stocks.

    All penalties are solved from the moments of one pass. The saved models are fitted
    on all examples with the chosen penalty; the report has one row per symbol with at
    least ``min_examples``.
    """
    model_path = model_path or f"{new_run_dir(spark, 'tuned-models')}/models"
    placed = rows_after(label_next_close(spark, tables_dir), ["symbol"], F.floor(F.col("time_s") / 86400),
                        [F.col("time_s"), F.col("line_id")], "_after", "_total")
    placed = placed.where(F.col("_total") >= min_examples)
    newest = F.col("_after") < F.floor(F.col("_total") / 5)
    moments = placed.groupBy("symbol").agg(
        *elastic_net.moment_columns(FEATURES, "label", ~newest),
        *elastic_net.moment_columns(FEATURES, "label", newest, prefix="test_"),
        *elastic_net.moment_columns(FEATURES, "label", prefix="all_"))
    staged = f"{new_run_dir(spark, 'tuning')}/report"
    elastic_net.tune_from_moments(moments, FEATURES, PENALTIES).write.parquet(staged)
    tuned = spark.read.parquet(staged)
    write_model_table(tuned.withColumn("n_test", F.col("n_validation")), model_path, overwrite)
    return tuned.drop("intercept", "coefficients")


def promote_retrained_models(spark: SparkSession, tables_dir: str, registry_path: str,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Retrain every symbol's model and add those to the registry that forecast its
    held-out examples better than its current one, or that are its first.

    ``registry_path`` is the registry table; its rows stay as they are. Run again, it
    promotes nothing, as the current models are then as good. One run at a time, as
    versions and ids follow the highest that a run finds.
    """
    run_dir = new_run_dir(spark, "promotion")
    examples = label_previous_close(spark, tables_dir)
    registry = spark.read.parquet(registry_path)
    train_split_models(examples, seed).write.parquet(f"{run_dir}/candidates")
    candidates = spark.read.parquet(f"{run_dir}/candidates")
    highest = registry.groupBy("symbol").agg(F.max("version").alias("highest"))
    models = (candidates
              .select("symbol", "n_test", F.col("intercept").alias("new_intercept"), "coefficients",
                      *[F.col("coefficients")[i].alias(f"new_{name}") for i, name in enumerate(FEATURES)])
              .join(scoring.latest_models(registry).drop("version"), "symbol", "left")
              .join(highest, "symbol", "left"))

    # Both errors come from one aggregate, so equal models have equal errors.
    def rmse(forecast: Column) -> Column:
        return F.sqrt(F.avg((forecast - F.col("label")) * (forecast - F.col("label"))))

    tested = examples.where(history.split_flag(seed, F.col("symbol"), F.col("time_s")))
    errors = join_small(tested, models, "symbol").groupBy("symbol").agg(
        rmse(scoring.linear_forecast("new_", "new_intercept")).alias("candidate_rmse"),
        rmse(scoring.linear_forecast()).alias("current_rmse"))
    promoted = F.col("model_id").isNull() | F.coalesce(F.col("candidate_rmse") < F.col("current_rmse"), F.lit(False))
    compared = models.join(errors, "symbol", "left").select(
        "symbol", F.col("model_id").alias("current_model_id"), "n_test", "candidate_rmse", "current_rmse",
        promoted.alias("promoted"),
        F.when(promoted, F.coalesce("highest", F.lit(0)) + 1).cast("int").alias("new_version"),
        F.col("new_intercept").alias("intercept"), "coefficients")
    # Stored first: the registry read above is about to change.
    compared.write.parquet(f"{run_dir}/report")
    report = spark.read.parquet(f"{run_dir}/report")
    last_id = registry.agg(F.max("model_id")).first()[0] or 0
    new = report.where("promoted").select(
        (F.row_number().over(Window.orderBy("symbol")) + F.lit(last_id)).alias("model_id"), "symbol",
        F.col("new_version").alias("version"), "intercept", "coefficients",
        F.array(*map(F.lit, FEATURES)).alias("feature_names"), F.current_timestamp().alias("created_at"))
    known = {field.name: field.dataType for field in registry.schema}
    new.select(*[F.col(name).cast(known[name]) for name in new.columns if name in known]) \
        .write.mode("append").parquet(registry_path)
    return report.drop("intercept", "coefficients")


def train_next_close_models(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            overwrite: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """As :func:`train_symbol_models`, trained to forecast the next close."""
    return _train_and_save(spark, label_next_close(spark, tables_dir), model_path, overwrite, seed)


def bar_table_examples(merged: DataFrame) -> DataFrame:
    """Previous-close examples from the merged bar table (one version per
    bar time): complete rows ordered by bar time per symbol."""
    typed = merged.select(F.col("msg_id").alias("line_id"), "symbol",
                          F.unix_seconds("bar_ts").alias("time_s"), "open", "high", "low", "close", "volume")
    return history.label_examples(typed, "previous", tie_columns=())


def train_models_from_bars(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                           overwrite: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Retrain the per-symbol models from bars merged off the topic."""
    merged = bar_topic.upsert_bar_table(spark, tables_dir)
    return _train_and_save(spark, bar_table_examples(merged), model_path, overwrite, seed)


def _with_registry_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples = label_previous_close(spark, tables_dir)
    models = latest_models(spark, tables_dir).drop("version")
    return join_small(examples, models, "symbol").withColumn("forecast", scoring.linear_forecast())


def predict_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled history example forecast by its symbol's current
    registry model, for backtesting."""
    scored = _with_registry_forecast(spark, tables_dir)
    return scored.select("line_id", "symbol", "time_s", "model_id", "label",
                         F.col("forecast").alias("prediction"),
                         (F.col("forecast") - F.col("label")).alias("error"))


def evaluate_registry_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: the registry model's RMSE and MAE over all its examples."""
    scored = _with_registry_forecast(spark, tables_dir)
    err = F.col("forecast") - F.col("label")
    return scored.groupBy("symbol").agg(
        F.first("model_id").alias("model_id"),
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))


def preview_predictions(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` scored examples by symbol, time and line: forecast,
    label and features, for a quick look at a model run."""
    scored = _with_registry_forecast(spark, tables_dir)
    return (scored.select("symbol", "time_s", "line_id", F.col("forecast").alias("prediction"),
                          "label", "open", "high", "low", "close")
            .orderBy("symbol", "time_s", "line_id").limit(rows))
