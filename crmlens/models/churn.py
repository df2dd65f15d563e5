"""A churn classifier trained on the churn feature table with Spark ML.

Training examples are the churn features computed as of an earlier date
(`as_of` minus the horizon) from the facts known then; the label says
whether the customer had no interaction during the horizon that followed.
Features are assembled and scaled in the JVM and a logistic regression is
fitted with Spark's distributed optimiser, so nothing is collected.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import ntz_literal
from crmlens.models.ranking import with_rows_above
from crmlens.operators.features import churn_features

KEY = "customer_id"

# Measured features; each NULL-able one also gets a 0/1 "missing" indicator.
NUMERIC_FEATURES = (
    "recency_days",
    "interaction_count_90d",
    "purchase_count",
    "days_since_last_purchase",
    "total_revenue",
    "campaign_response_rate",
    "has_test_drive",
    "avg_days_between_services",
)
NULLABLE_FEATURES = ("days_since_last_purchase", "campaign_response_rate", "avg_days_between_services")


def labelled_examples(
    customer_ids: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    horizon_days: int = 180,
) -> DataFrame:
    """Features as of (as_of - horizon) with label 1 for no interaction in the horizon.

    Only facts dated at or before the feature date feed the features, so no
    future row leaks into them; customers without any interaction by then
    have no behaviour to learn from and are left out.
    """
    cutoff: dt.datetime = config.as_of - dt.timedelta(days=horizon_days)
    past = dataclasses.replace(config, as_of=cutoff)
    cut = ntz_literal(cutoff)
    feats = churn_features(
        customer_ids,
        interactions.where(F.col("interaction_date") <= cut),
        transactions.where(F.col("transaction_date") <= cut),
        past,
    ).where(F.col("recency_days").isNotNull())
    active = (
        interactions.where((F.col("interaction_date") > cut) & (F.col("interaction_date") <= ntz_literal(config.as_of)))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.lit(True).alias("_active"))
    )
    return feats.join(active, KEY, "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    ).drop("_active")


def past_candidates(
    interactions: DataFrame,
    transactions: DataFrame,
    cutoff: dt.datetime,
    config: CrmConfig = DEFAULT_CONFIG,
    horizon_days: int = 180,
) -> DataFrame:
    """Customers with an interaction before `cutoff`, their features from the facts
    dated before it, and label 1 for no interaction in the `horizon_days` from it on."""
    start, end = ntz_literal(cutoff), ntz_literal(cutoff + dt.timedelta(days=horizon_days))
    when = F.col("interaction_date")
    known = interactions.where(when < start)
    seen = interactions.where(F.col(KEY).isNotNull() & (when < end)).groupBy(KEY).agg(
        F.min(when).alias("_first"), F.max(when).alias("_last")
    )
    seen = seen.where(F.col("_first") < start).select(KEY, (F.col("_last") < start).cast("double").alias("label"))
    features = churn_features(
        seen, known, transactions.where(F.col("transaction_date") < start), dataclasses.replace(config, as_of=cutoff)
    )
    return features.join(seen, KEY)


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric, NULL-free model columns plus missing-value indicators."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    cols.update({f"{c}_missing": F.col(c).isNull().cast("double") for c in NULLABLE_FEATURES})
    return features.withColumns(cols)


def input_columns() -> list[str]:
    return list(NUMERIC_FEATURES) + [f"{c}_missing" for c in NULLABLE_FEATURES]


def churn_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=input_columns(), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def train_churn_model(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return churn_pipeline(reg_param).fit(model_inputs(examples))


def holdout_auc(model: PipelineModel, examples: DataFrame) -> float:
    scored = model.transform(model_inputs(examples))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """`features` with churn_probability; equal features get equal probabilities."""
    scored = model.transform(model_inputs(features))
    return scored.select(*features.columns, vector_to_array("probability")[1].alias("churn_probability"))


def churn_ranks(scores: DataFrame) -> DataFrame:
    """customer_id, churn_probability and churn_rank: 1 plus the customers with a higher probability."""
    groups = scores.groupBy("churn_probability").agg(F.count(F.lit(1)).alias("_rows"))
    ranks = with_rows_above(groups, "churn_probability", "_rows").select("churn_probability", (F.col("above") + 1).cast("int").alias("churn_rank"))
    return scores.select(KEY, "churn_probability").join(ranks, "churn_probability").select(KEY, "churn_probability", "churn_rank")


def risk_groups(scores: DataFrame, groups: int = 10) -> DataFrame:
    """Customers, churned customers and mean probability of `groups` groups of equal size, highest risk first.

    `scores` has churn_probability and label. Sizes differ by one at most, the
    larger groups first. Customers with equal probability are counted
    together; where they fall into two groups, the churned ones come first.
    """
    equal = scores.groupBy("churn_probability").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("label").cast("long").alias("_churned")
    )
    total = scores.count()
    size, larger = divmod(total, groups)
    bounds = [(g + 1, g * size + min(g, larger), (g + 1) * size + min(g + 1, larger)) for g in range(groups)]
    each = F.explode(F.array(*[F.struct(F.lit(g).alias("g"), F.lit(a).alias("a"), F.lit(b).alias("b")) for g, a, b in bounds]))
    start = F.col("above")

    def shared(length: Column) -> Column:
        """Of `length` customers from `start` on, those between the group's bounds."""
        return F.greatest(F.least(start + length, F.col("_group.b")) - F.greatest(start, F.col("_group.a")), F.lit(0))

    cut = with_rows_above(equal, "churn_probability", "_rows").withColumn("_group", each)
    cut = cut.select(F.col("_group.g").alias("risk_group"), "churn_probability", shared(F.col("_rows")).alias("_n"), shared(F.col("_churned")).alias("_c"))
    return cut.where("_n > 0").groupBy("risk_group").agg(
        F.sum("_n").cast("long").alias("customers"),
        F.sum("_c").cast("long").alias("churned_customers"),
        (F.sum(F.col("churn_probability") * F.col("_n")) / F.sum("_n")).alias("mean_probability"),
    )
