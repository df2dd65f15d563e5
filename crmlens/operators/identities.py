"""Which customer records belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.components import components
from crmlens.operators.customers import normalize_contacts
from crmlens.operators.joins import HOT_KEY_ROWS, skew_safe_join

KEY = "customer_id"


def contact_links(customers: DataFrame, config: CrmConfig = DEFAULT_CONFIG, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(a, b) links from records to the lowest id with the same email or phone.

    Contacts that more than `max_shared_records` records hold are placeholders and
    link nobody. Counts are partial aggregates, and the records of a placeholder
    are spread before they are dropped.
    """
    known = normalize_contacts(customers.select(KEY, "email", "phone"), config)
    contacts = known.select(KEY, F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")), F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")))).alias("contact"))
    contacts = contacts.where("contact.value <> ''").select(KEY, F.concat_ws(":", "contact.kind", "contact.value").alias("contact"))
    shared = contacts.groupBy("contact").agg(F.min(KEY).alias("lowest"), F.count(F.lit(1)).alias("records")).where(F.col("records").between(2, config.max_shared_records))
    linked = skew_safe_join(contacts, shared.select("contact", "lowest"), "contact", "inner", min_rows=hot_key_rows)
    return linked.select(F.col(KEY).alias("a"), F.col("lowest").alias("b"))


def customer_identities(customers: DataFrame, config: CrmConfig = DEFAULT_CONFIG, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(customer_id, person_id, record_count) of every record.

    Records connected by a chain of shared contacts, however long, are one
    person, named by its lowest customer_id. A record without links is a person
    of its own.
    """
    roots = components(contact_links(customers, config, hot_key_rows))
    people = customers.select(KEY).join(roots.withColumnRenamed("node", KEY), KEY, "left").select(KEY, F.coalesce("root", KEY).alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("record_count"))
    return people.join(sizes, "person_id").select(KEY, "person_id", "record_count")
