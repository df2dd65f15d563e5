"""Plans for training the churn model, applying it and testing it on past data."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.models import churn
from crmlens.operators.features import churn_features
from crmlens.plans.inputs import raw_inputs
from crmlens.session import job_dir
from crmlens.sources.tables import latest_version_or_none, new_version_path, read_latest, write_table

CURRENT_MODEL = "current_model"  # the table that names the model version saved last


def churn_model_train(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, seed: int = 42, test_share: float = 0.2
) -> DataFrame:
    """Train the churn model on 80% of the labelled customers and report on the rest.

    The fitted pipeline is saved as a new version below `out_dir`/model. Returns (metric, value)
    rows: held-out AUC, example counts, churn share and the coefficient of
    every standardised input.
    """
    raw = raw_inputs(spark, raw_dir)
    out = out_dir or job_dir(spark, "churn_model_train")
    examples_version = write_table(
        churn.labelled_examples(raw.survivor_ids, raw.interactions, raw.transactions, raw.config),
        f"{out}/examples",
    )
    examples = spark.read.parquet(examples_version)
    train, test = examples.randomSplit([1.0 - test_share, test_share], seed=seed)
    model = churn.train_churn_model(train)
    saved = new_version_path(f"{out}/model")
    model.write().save(saved)
    write_table(spark.createDataFrame([(saved.rsplit("/", 1)[-1],)], "version string"), f"{out}/{CURRENT_MODEL}")
    counts = examples.agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")
    ).first()
    coefficients = model.stages[-1].coefficients.toArray().tolist()
    rows = [
        ("holdout_auc", float(churn.holdout_auc(model, test))),
        ("examples", float(counts["n"])),
        ("churn_share", float(counts["share"] or 0.0)),
    ] + [(f"coefficient:{name}", float(v)) for name, v in zip(churn.input_columns(), coefficients)]
    return spark.createDataFrame(rows, "metric string, value double")


def churn_model_score(spark: SparkSession, raw_dir: str, model_dir: str | None = None) -> DataFrame:
    """Rank the surviving customers by the churn probability that a trained model gives them.

    `model_dir` is the output folder of churn_model_train, by default the one that it
    writes to itself. The model saved there last is used; only if there is none,
    one is trained first.
    """
    raw = raw_inputs(spark, raw_dir)
    model_dir = model_dir or job_dir(spark, "churn_model_train")
    if latest_version_or_none(spark, f"{model_dir}/{CURRENT_MODEL}") is None:
        churn_model_train(spark, raw_dir, model_dir)
    version = read_latest(spark, f"{model_dir}/{CURRENT_MODEL}").first()["version"]
    model = PipelineModel.load(f"{model_dir}/model/{version}")
    features = churn_features(raw.survivor_ids, raw.interactions, raw.transactions, raw.config)
    scores = churn.churn_scores(model, features).select("customer_id", "churn_probability")
    return churn.churn_ranks(spark.read.parquet(write_table(scores, f"{model_dir}/scores")))


def churn_model_backtest(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, horizon_days: int = 180
) -> DataFrame:
    """Learn from customers two horizons ago, score those of one horizon ago, and compare with what they did since.

    Returns no rows if nobody had an interaction by the first of these days.
    """
    raw = raw_inputs(spark, raw_dir)
    out = out_dir or job_dir(spark, "churn_model_backtest")
    horizon = dt.timedelta(days=horizon_days)
    earlier, later = (
        spark.read.parquet(write_table(examples.join(raw.survivor_ids, "customer_id", "left_semi"), f"{out}/{name}"))
        for name, examples in (
            (name, churn.past_candidates(raw.interactions, raw.transactions, cutoff, raw.config, horizon_days))
            for name, cutoff in (("earlier", raw.config.as_of - 2 * horizon), ("later", raw.config.as_of - horizon))
        )
    )
    if earlier.isEmpty():
        return churn.risk_groups(later.limit(0).select(F.lit(0.0).alias("churn_probability"), "label"))
    scores = churn.churn_scores(churn.train_churn_model(earlier), later).select("churn_probability", "label")
    return churn.risk_groups(spark.read.parquet(write_table(scores, f"{out}/scores")))
