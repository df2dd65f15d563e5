"""Hard negatives: vectors of another label that are nearly as close as one's own.

Every vector is cut into segments, of which the mean and the deviation (the length
of what differs from the mean) are stored. A segment's share in the inner product
of two vectors is the product of the means times the segment's length, give or
take the product of the deviations. Summed up, that bounds a pair's score from both
sides without looking at the vectors. Segments are first taken together and then
refined: what a coarse level can't rule out goes to the next, and what is left
is scored exactly. Results are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.llm.tables import read, written

SEGMENTS = 16
TOGETHER = (16, 4, 1)  # segments taken as one, level by level
ROWS = 8192  # vectors in a block
ANCHORS = 4096  # anchors in a block

VECTOR = "id long, label long, values array<long>, means array<double>, deviations array<double>"
FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
FOUND_DDL = "anchor_id long, positive_id long, positive_score long, id long, score long"


def labelled(vectors: DataFrame, id_: Column, label: Column, vector: str, scale: int = 256) -> DataFrame:
    """(id, label, values) with values floor(scale * x) as long.

    Rows without id, label or vector, and those with a NULL, NaN or infinite
    component, are left out. Of several rows with one id the first by label and
    values counts.
    """
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    fit = vectors.where(F.col(vector).isNotNull() & id_.isNotNull() & label.isNotNull()).where(~unfit)
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = fit.select(id_.cast("long").alias("id"), F.struct(label.cast("long").alias("label"), values.alias("values")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.values")


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.int64) -> np.ndarray:
    """Rows of a list column, filled up with zeros to `width`."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
    out = np.zeros((len(lists), width), kind)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _summaries(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds means and deviations of SEGMENTS segments to vectors of `width` components."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column(2), width, np.float64).reshape(batch.num_rows, SEGMENTS, -1)
            means = parts.mean(2)
            deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(2))
            lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (means, deviations)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=["id", "label", "values", "means", "deviations"])

    return summarise


def levels(means: np.ndarray, deviations: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(means, deviations) at each level, the coarsest first, so that bounds are sums of products.

    Means are multiplied by the root of the segment's length. Of segments taken
    together the deviation follows from theirs and from how far their means differ.
    """
    out = []
    for together in TOGETHER:
        split = means.reshape(len(means), -1, together)
        mean = split.mean(2)
        within = (deviations**2).reshape(split.shape).sum(2)
        between = length * ((split - mean[:, :, None]) ** 2).sum(2)
        out.append((mean * np.sqrt(length * together), np.sqrt(within + between)))
    return out


def _first(query: np.ndarray, query_levels: list, rows: np.ndarray, row_levels: list, ids: np.ndarray, alive: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (low, high) the k best (ids, scores) in it, ties to the smaller id, among the rows at `alive`."""
    for (mean, deviation), (means, deviations) in zip(query_levels, row_levels, strict=True):
        middle, reach = means[alive] @ mean, deviations[alive] @ deviation
        reach += 0.5 + 1e-9 * (np.abs(middle) + reach)  # beyond rounding errors
        lower, upper = middle - reach, middle + reach
        stays = np.zeros(len(alive), bool)
        for low, high in windows:
            sure = lower[(lower >= low) & (upper <= high)]  # in the window whatever their exact score
            least = max(low, np.partition(sure, -k)[-k]) if len(sure) >= k else low
            stays |= (upper >= least) & (lower <= high)
        alive = alive[stays]
    scores, ids = (rows[alive] @ query).astype(np.int64), ids[alive]
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    inside = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
    return [(ids[i], scores[i]) for i in inside]


def _compare(width: int, k: int, same_label: bool, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a block of anchors with a block of vectors, of the anchor's label or of others."""

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return FOUND.empty_table()
        rows, queries = _matrix(held["values"], width), _matrix(asked["values"], width)
        if width * int(np.abs(rows).max(initial=0)) * int(np.abs(queries).max(initial=0)) < 1 << 53:  # exact and faster
            rows, queries = rows.astype(np.float64), queries.astype(np.float64)
        row_levels, query_levels = (levels(*(_matrix(t[c], SEGMENTS, np.float64) for c in ("means", "deviations")), width // SEGMENTS) for t in (held, asked))
        ids, labels, out = held["id"].to_numpy(), held["label"].to_numpy(), []
        positives = [[(None, None)]] * asked.num_rows if same_label else [[(p["id"], p["score"]) for p in x] for x in asked["positives"].to_pylist()]
        for i, (id_, label) in enumerate(zip(asked["id"].to_pylist(), asked["label"].to_pylist(), strict=True)):
            alive = np.flatnonzero((labels == label) & (ids != id_) if same_label else labels != label)
            windows = np.array([(-np.inf, np.inf)] if same_label else [(-(-low * p // 100), high * p // 100) for _, p in positives[i]], np.float64)
            best = _first(queries[i], [(m[i], d[i]) for m, d in query_levels], rows, row_levels, ids, alive, windows, k)
            out += [(id_, *positive, *pair) for positive, found in zip(positives[i], best, strict=True) for pair in zip(*(x.tolist() for x in found), strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, FOUND, strict=True)], schema=FOUND)

    return compare


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The k best of each group over all blocks."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of every hard negative.

    `vectors` has id (without repeats), label and values (array of long, small
    enough that products fit in a long); shorter vectors count as filled up with zeros.
    An anchor's positives are the vectors of its label with the highest inner
    products; a positive's hard negatives are the vectors of other labels with the
    highest ones between `low` and `high` percent of the positive's. Ties go to
    the smaller id. With fewer candidates all are returned.
    """
    widest, n, n_anchors = vectors.agg(F.max(F.size("values")), F.count(F.lit(1)), F.count_if(is_anchor)).first()
    width = max(-(-(widest or 0) // SEGMENTS), 1) * SEGMENTS
    rows = written(vectors.select("id", "label", "values").mapInArrow(_summaries(width), VECTOR), "negatives-vectors")

    def block(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("id"), blocks).cast("int")

    def every(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks - 1))

    def renewed(df: DataFrame) -> DataFrame:
        """`df` with columns that Spark tells from those of the table it comes from."""
        return df.select(*(F.col(c).alias(c) for c in df.columns))

    # A label is dealt into blocks by its size, so that a frequent one is compared in many tasks.
    sizes = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("parts"), F.ceil(F.count_if(is_anchor) / ANCHORS).cast("int").alias("asking")).where("asking > 0")
    dealt = rows.join(sizes, "label")
    key = ["label", "c", "q"]
    asked = dealt.where(is_anchor).withColumns({"q": block(F.col("asking")), "c": every(F.col("parts"))}).drop("parts", "asking")
    held = dealt.withColumns({"c": block(F.col("parts")), "q": every(F.col("asking"))}).drop("parts", "asking")
    found = asked.groupBy(*key).cogroup(renewed(held).groupBy(*key)).applyInArrow(_compare(width, positives, True, low, high), FOUND_DDL)
    of_anchor = _ranked(found, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = written(rows.join(of_anchor, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "negatives-anchors")

    parts, asking = (F.lit(-(-x // size) or 1) for x, size in ((n, ROWS), (n_anchors, ANCHORS)))
    asked = anchors.withColumns({"q": block(asking), "c": every(parts)})
    held = rows.withColumns({"c": block(parts), "q": every(asking)})
    found = asked.groupBy("c", "q").cogroup(renewed(held).groupBy("c", "q")).applyInArrow(_compare(width, negatives, False, low, high), FOUND_DDL)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one counts under the next label."""
    id_, label = F.col("vec_id"), F.col("label")
    label = F.when(id_ % 7 == 0, (label + 1) % 10).otherwise(label)
    vectors = written(labelled(read(spark, folder, "embeddings"), id_, label, "embedding"), "negatives-labelled")
    return hard_negatives(vectors, F.col("id") % 50 == 0)
