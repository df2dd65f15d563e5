"""Loading of the raw tables and the refined layer derived from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.customers import customer_360, survivors
from crmlens.operators.facts import clean_interactions, clean_transactions
from crmlens.sources.tables import read_table


@dataclass
class RawInputs:
    """Lazily loaded raw tables of one folder, with the refined tables built on them."""

    spark: SparkSession
    raw_dir: str
    config: CrmConfig = DEFAULT_CONFIG
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.raw_dir, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def interactions(self) -> DataFrame:
        return self.table("raw_interactions")

    @property
    def transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("raw_campaigns")

    @property
    def sync(self) -> DataFrame:
        return self.table("customer_sync")

    @property
    def c360(self) -> DataFrame:
        """The full customer master."""
        if "_c360" not in self._cache:
            self._cache["_c360"] = customer_360(self.customers, self.config)
        return self._cache["_c360"]

    def master(self, *columns: str) -> DataFrame:
        """The customer master with only the given attribute columns.

        Deduplication needs just the id, email and created_at; projecting
        first keeps the dedup shuffle narrow.
        """
        needed = ["customer_id", "email", "created_at", *[c for c in columns if c not in ("email", "created_at")]]
        return customer_360(self.customers.select(*needed), self.config)

    @property
    def survivor_ids(self) -> DataFrame:
        if "_ids" not in self._cache:
            self._cache["_ids"] = survivors(self.master())
        return self._cache["_ids"]

    @property
    def clean_interactions(self) -> DataFrame:
        return clean_interactions(self.interactions, self.survivor_ids)

    @property
    def clean_transactions(self) -> DataFrame:
        return clean_transactions(self.transactions, self.survivor_ids, self.config)


def raw_inputs(spark: SparkSession, raw_dir: str, config: CrmConfig = DEFAULT_CONFIG) -> RawInputs:
    return RawInputs(spark, raw_dir, config)
