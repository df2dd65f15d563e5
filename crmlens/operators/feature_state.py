"""Churn features kept up to date from new facts only.

The facts counted so far are saved as three tables of partial aggregates, which merge
with those of new facts:

* totals: one row per customer with its counts, latest dates and revenue
* recent_interactions: interactions per customer and instant since the activity cutoff
* service_days: service visits per customer and day, with the first and last time of day

None of them depends on the order in which facts arrive, so a late fact counts as if it
had been there from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import ntz_literal
from crmlens.operators.facts import select_interactions
from crmlens.operators.features import KEY, feature_columns, interaction_aggregates, purchase_aggregates, service_days, service_totals

# How two partial aggregates of one key become one.
MERGES = {
    "totals": {
        "last_interaction_date": F.max, "linked": F.sum, "linked_positive": F.sum,
        "purchase_count": F.sum, "last_purchase_date": F.max, "revenue": F.sum, "test_drives": F.sum,
    },
    "recent_interactions": {"interactions": F.sum},
    "service_days": {"_n": F.sum, "_first_tod": F.min, "_last_tod": F.max},
}
KEYS = {"totals": [KEY], "recent_interactions": [KEY, "interaction_date"], "service_days": [KEY, "_day"]}


def partial_aggregates(interactions: DataFrame, transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The three tables for the given clean facts alone."""
    recent = select_interactions(interactions.where(F.col(KEY).isNotNull()), since=ntz_literal(config.activity_cutoff))
    by_interactions = interaction_aggregates(interactions, config).drop("interactions_90d")
    return {
        "totals": by_interactions.join(purchase_aggregates(transactions, config), KEY, "full"),
        "recent_interactions": recent.groupBy(*KEYS["recent_interactions"]).agg(F.count(F.lit(1)).alias("interactions")),
        "service_days": service_days(transactions, config),
    }


def merge_aggregates(saved: dict[str, DataFrame], new: dict[str, DataFrame], config: CrmConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Both sets of partial aggregates as one, in the columns and types of `saved`.

    Interactions before the config's activity cutoff leave recent_interactions, so it
    stays as small as the last days are while the reference date moves on.
    """
    merged = {}
    for name, merges in MERGES.items():
        types = dict(saved[name].dtypes)
        both = saved[name].unionByName(new[name]).groupBy(*KEYS[name]).agg(*(f(c).alias(c) for c, f in merges.items()))
        merged[name] = both.select(*(F.col(c).cast(types[c]).alias(c) for c in saved[name].columns))
    merged["recent_interactions"] = select_interactions(merged["recent_interactions"], since=ntz_literal(config.activity_cutoff))
    return merged


def features_of_aggregates(customer_ids: DataFrame, saved: dict[str, DataFrame], config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """One churn feature row per customer of `customer_ids`, equal to churn_features over all facts counted in `saved`."""
    recent = select_interactions(saved["recent_interactions"], since=ntz_literal(config.activity_cutoff))
    joined = (
        customer_ids.select(KEY)
        .join(saved["totals"], KEY, "left")
        .join(recent.groupBy(KEY).agg(F.sum("interactions").alias("interactions_90d")), KEY, "left")
        .join(service_totals(saved["service_days"]), KEY, "left")
    )
    return feature_columns(joined, config)
