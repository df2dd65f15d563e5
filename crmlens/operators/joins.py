"""Join strategies that stay balanced when one key holds a large share of rows.

Spark's shuffle joins send every row of a key to one task. CRM facts are
skewed (a fleet account, a NULL or placeholder key), so the joins here
split the work:

* ``lookup_join`` broadcasts a lookup table only after checking that
  it holds at most a given number of rows; larger tables are shuffled.
* ``skew_safe_join`` spreads the heaviest keys of the large side over many
  tasks and copies their few lookup rows to each of them, so the large side
  is read and shuffled once.
* ``keep_keys`` and ``drop_keys`` restrict a per-key result (one row per
  key, already aggregated) to a key set, in a form the optimizer keeps
  above the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000  # a key and a number each, so a few MB
NULL_KEY_PARTS = 1 << 20
MAX_BROADCAST_ROWS = 1_000_000  # a campaign-sized row is under 100 bytes, so at most ~100 MB


def fits_in(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows, counted where they lie."""
    return df.count() <= max_rows


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS) -> DataFrame:
    """The heaviest non-NULL keys of `df` with at least `min_rows` rows each, as (key, _parts).

    `_parts` is the number of tasks that share the key, `min_rows` rows or
    fewer each. The count is a partial aggregate, so it costs one small row
    per key and map task; the limit bounds what is later broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.where(F.col("_rows") >= min_rows).orderBy(F.desc("_rows"), key).limit(limit)
    return heavy.select(key, (F.ceil(F.col("_rows") / F.lit(min_rows)) + 1).cast("int").alias("_parts"))


def dealt_for_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a `_part`: rows of `hot` keys (key, _parts) and of no key are dealt to several parts, `right` rows copied to each."""
    hot = F.broadcast(hot)
    parts = F.when(F.col(key).isNull(), F.lit(NULL_KEY_PARTS)).otherwise(F.coalesce("_parts", F.lit(1)))
    part = F.when(parts > 1, F.pmod(F.xxhash64(*left.columns), parts)).otherwise(F.lit(0)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    dealt, copied = (df.join(hot, key, "left").withColumn("_part", c).drop("_parts") for df, c in ((left, part), (right, copies)))
    return dealt, copied


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int | None = HOT_KEY_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Equi-join on `key` that never sends a hot key's rows through one shuffle task.

    `right` must hold at most one row per key (a customer master, a
    per-customer aggregate, a campaign table); `how` is one of inner, left,
    left_semi or left_anti. Rows of a hot key are dealt by a hash of their
    columns into several parts, each of which meets its own copy of the
    key's `right` row. Rows with a NULL key match nothing and are dealt the
    same way. A row's part depends on its values alone, so a task that runs
    again after a lost executor deals its rows as before. With min_rows None
    (a caller that knows its keys are balanced) this is the ordinary join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if min_rows is None:
        return left.join(right, key, how)
    dealt, copied = dealt_for_join(left, right, key, hot_keys(left, key, min_rows, max_hot_keys))
    return dealt.join(copied, [key, "_part"], how).drop("_part")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    min_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join facts to a lookup with one row per key: broadcast when the lookup is
    provably small, otherwise the skew-safe shuffle join."""
    if fits_in(lookup, max_broadcast_rows):
        return facts.join(F.broadcast(lookup), key, how)
    return skew_safe_join(facts, lookup, key, how, min_rows=min_rows)


def keep_keys(per_key: DataFrame, ids: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows of a per-key result (one row per key) whose key is in `ids`.

    An inner join with the distinct ids, not a semi join: Catalyst pushes a
    semi join below the aggregate that built `per_key`, which would match
    every raw fact row (and a hot key's rows in one task) instead of one
    row per key.
    """
    return per_key.join(ids.select(key).distinct(), key, "inner")


def drop_keys(per_key: DataFrame, ids: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows of a per-key result whose key is NULL or not in `ids`.

    A left join and a NULL test rather than an anti join, for the same
    reason as keep_keys: the anti join would be pushed below the aggregate.
    """
    flagged = ids.select(key).distinct().withColumn("_in_ids", F.lit(True))
    return per_key.join(flagged, key, "left").where(F.col("_in_ids").isNull()).drop("_in_ids")
