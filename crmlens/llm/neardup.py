"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles, and its sketch the k smallest
shingle hashes. Documents with equal sets form a class, which one member
stands for from then on. Inverted lists of the retained hashes bring together
classes that overlap; a pair's similarity is first estimated on the k smallest
hashes of both sketches' union, then computed on the full sets.

Each class enters the lists of its rarest retained hashes only, as many as a
pair at the threshold needs to meet in one of them, so that widespread passages
bring nothing together. Lists that are long nonetheless belong to groups of
near copies. Their members' full sets are compared in blocks, and a block
reports no more links than connect what it found linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from crmlens.llm.hashing import mix, text_slices, window_hashes, word_hashes, word_spans
from crmlens.llm.tables import fresh_name, read, written
from crmlens.operators.components import components

SHINGLE = 5
PERCENT = 75
SKETCH = 32
RAREST = 22  # a pair at the threshold shares 11 or more of 32 retained hashes but for one in 20,000
LEAST_ESTIMATE = 45  # percent; 3.9 standard deviations of the estimate below the threshold
LONG_LIST = 32
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 20
PART_SHINGLES = 1 << 17
COLUMNS = 1024
ROWS = 256


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle, one without words has none."""
    for first, end in text_slices(texts):
        data, starts, ends, bounds = word_spans(texts.slice(first, end - first))
        words = word_hashes(data, starts, ends, lower=True)
        shingles = window_hashes(words, SHINGLE)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= SHINGLE:
                yield np.unique(shingles[low : high - SHINGLE + 1])
            else:
                yield window_hashes(words[low:high], high - low) if high > low else shingles[:0]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, spreads, kept = [], [], [], []
        for hashes in _shingle_sets(batch.column(1)):
            sizes.append(len(hashes))
            sums.append(int(mix(hashes).sum(dtype=np.uint64).astype(np.int64)))
            spreads.append(int(mix(hashes ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).astype(np.int64)))
            kept.append((hashes[:SKETCH] ^ np.uint64(1 << 63)).view(np.int64))  # in the same order as signed numbers
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *batch.columns[2:], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(spreads, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
            names=["row", "doc_id", "file", "place", "n_shingles", "sum_a", "sum_b", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end in text_slices(batch.column(1)):
            part = batch.slice(first, end - first)
            sets = [x.tobytes() for x in _shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "hashes"])


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (a + b - common)


def _views(sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Sets as arrays on the column's own memory."""
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in sets]


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two full sets are similar enough."""
    out = []
    for x, y in zip(_views(a), _views(b), strict=True):
        both = np.concatenate([x, y])
        both.sort()
        out.append(bool(_similar(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y))))
    return pa.array(out, pa.bool_())


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sorted sets share, counted in one range of hashes after the other to bound memory."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    parts = 1 + sum(map(len, sets)) // PART_SHINGLES
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(x, edges), len(x)] for x in sets])
    for low, high in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        _, column, times = np.unique(np.concatenate([x[i:j] for x, i, j in zip(sets, low, high, strict=True)]), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner, column = np.repeat(np.arange(len(sets)), high - low)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        width = int(column[-1]) + 1 if len(column) else 0
        for at in range(0, width, COLUMNS):
            first, end = np.searchsorted(column, [at, at + COLUMNS])
            has = np.zeros((len(sets), min(COLUMNS, width - at)), np.float32)
            has[owner[first:end], column[first:end] - at] = 1
            for i in range(0, len(sets), ROWS):
                common[i : i + ROWS] += has[i : i + ROWS] @ has.T
    return common


def _block_links(members: pa.Table) -> pa.Table:
    """Links that connect all similar members of a block, each to the smallest id it reaches."""
    ids = members["id"].to_numpy()
    order = np.argsort(ids)
    ids, sets = ids[order], _views(members["hashes"])
    sets = [sets[i] for i in order]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    common = _common(sets)
    strips = range(0, len(sets), ROWS)
    linked = [_similar(common[i : i + ROWS].astype(np.int64), sizes[i : i + ROWS, None], sizes[None, :]) for i in strips]
    root = np.arange(len(sets))
    while True:
        least = np.concatenate([np.where(strip, root[None, :], len(sets)).min(axis=1) for strip in linked])
        least = np.minimum(root, least)
        least = least[least]
        if (least == root).all():
            break
        root = least
    apart = root != np.arange(len(sets))
    return pa.table({"a": ids[apart], "b": ids[root[apart]]})


def _links(docs: DataFrame, rows: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b) links between classes that connect all similar ones; classes has id, n_shingles and sketch, and rows tells where in docs an id lies."""
    posted = written(classes.select("id", "n_shingles", F.explode("sketch").alias("hash")), "neardup-posted")
    lengths = posted.groupBy("hash").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles")).where("members > 1")
    # A class's single hashes are its rarest, so they count towards the RAREST and need no row.
    held = posted.join(lengths, "hash").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("members", "hash", "shingles"))).alias("lists"))
    known = F.least(F.col("n_shingles"), F.lit(SKETCH))
    # A set that is posted whole can miss a similar one in as many lists as their union has hashes beyond SKETCH.
    whole = F.greatest(F.floor(known * (100 - PERCENT) / 100), F.floor(100 * known / PERCENT) - SKETCH) + 1
    enough = F.when(known < SKETCH, whole).otherwise(RAREST)
    entered = held.join(classes.select("id", "n_shingles"), "id").select("id", "n_shingles", F.explode(F.slice("lists", 1, F.greatest(enough - known + F.size("lists"), F.lit(0)).cast("int"))).alias("list"))
    entered = written(entered.select("id", "n_shingles", "list.*"), "neardup-entered")

    short = entered.where(F.col("members") <= LONG_LIST).select("hash", "id", "n_shingles")
    other = short.select("hash", F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))
    sized = 100 * F.least("n_shingles", "n_b") >= PERCENT * F.greatest("n_shingles", "n_b")
    pairs = short.join(other, "hash").where((F.col("id") < F.col("b")) & sized).select(F.col("id").alias("a"), "b").distinct()
    sketch_a, sketch_b = (classes.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))
    likely = pairs.join(sketch_a, "a").join(sketch_b, "b").where(100 * F.size(both) >= LEAST_ESTIMATE * F.size(union)).select("a", "b")
    likely = written(likely, "neardup-pairs")

    long = entered.where(F.col("members") > LONG_LIST)
    needed = likely.select(F.col("a").alias("id")).union(likely.select("b")).union(long.select("id")).distinct()
    places = rows.select("row", "file", "place").join(needed.withColumnRenamed("id", "row"), "row")
    texts = docs.join(places, ["file", "place"]).select("row", "text")
    sets = written(texts.mapInArrow(_full_sets, "id long, hashes binary"), "neardup-sets")

    set_a, set_b = (sets.select(F.col("id").alias(x), F.col("hashes").alias(f"hashes_{x}")) for x in "ab")
    short_links = likely.join(set_a, "a").join(set_b, "b").where(_linked("hashes_a", "hashes_b")).select("a", "b")

    # Every pair of blocks of a long list is a group of its own.
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = long.withColumn("blocks", blocks).withColumn("own", own).select("id", "hash", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("id", "hash", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    long_links = dealt.join(sets, "id").groupBy("hash", "i", "j").applyInArrow(_block_links, "a long, b long")
    return short_links.union(long_links)


def _placed(docs: DataFrame, file: str, place: str) -> DataFrame:
    """`docs` with a hash of each row's file and its place there, which name the row; what doesn't come from files is written first."""
    # Only a plain scan's metadata is that of its rows; behind a join it can be another table's.
    scan = docs._jdf.queryExecution().analyzed().children().isEmpty() and docs.inputFiles()
    rows = docs if scan else written(docs, "neardup-rows")
    return rows.select("*", F.xxhash64("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))


def _judged(docs: DataFrame) -> DataFrame:
    """file, place, doc_id, n_shingles, component_id and kept of every row of `docs` (text, doc_id, file, place)."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "text", "doc_id", "file", "place")
    rows = written(numbered.mapInArrow(_sketches, "row long, doc_id long, file long, place long, n_shingles long, sum_a long, sum_b long, sketch array<long>"), "neardup-sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("first")
    classes = rows.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct(place, "sketch")).alias("least"))
    classes = written(classes.select(*same, F.col("least.first.row").alias("id"), "least.first", "least.sketch"), "neardup-classes")
    roots = components(_links(docs, rows, classes))
    labels = written(classes.join(roots, F.col("id") == F.col("node"), "left").select(*same, "first", F.coalesce("root", "id").alias("root")), "neardup-labels")
    # Written, so that a component with very many classes can be split in the join.
    firsts = written(labels.groupBy("root").agg(F.min("first").alias("first")), "neardup-firsts")
    labels = labels.drop("first").join(firsts, "root").drop("root")
    found = rows.select("row", "doc_id", "file", "place", *same).join(labels, same, "left")
    return found.select("file", "place", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of `docs` (doc_id, text).

    Documents are linked when their sets' intersection holds at least 75 % of
    their union; component_id is the smallest doc_id reachable over links, and
    `kept` is true for one row that has it. NULL and blank texts are linked with
    nothing and kept. Every row is a document of its own, also where rows share a
    doc_id or have none; a row without doc_id is kept if no linked row has one.
    """
    file, place = fresh_name(docs, "row_file"), fresh_name(docs, "row_place")
    return _judged(_typed(_placed(docs, file, place), file, place)).drop("file", "place")


def _typed(docs: DataFrame, file: str, place: str) -> DataFrame:
    return docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), F.col(file).alias("file"), F.col(place).alias("place"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest doc_id stays."""
    file, place = fresh_name(docs, "row_file"), fresh_name(docs, "row_place")
    rows = _placed(docs, file, place)
    kept = _judged(_typed(rows, file, place)).where("kept").select(F.col("file").alias(file), F.col("place").alias(place))
    return rows.join(kept, [file, place], "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))
