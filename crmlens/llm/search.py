"""Exact nearest vectors by inner product with a pivot table.

Every vector's distances to a fixed set of pivots are computed once. By the
triangle inequality, the largest difference between a query's and a
candidate's distances to a pivot bounds their own distance from below, and so
their inner product from above. Candidates are evaluated in the order of that
bound until no other can reach the k-th best score, so results are exact.
Queries meet all candidates in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.llm.tables import read, written

PIVOTS = 48
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
FIRST_CHUNK = 64


def quantised(vectors: DataFrame, id_: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, values) with values floor(scale * x) as long.

    Vectors that are NULL or hold NULL, NaN or infinite components are left
    out, and so are exact repeats of a row. An id can have several vectors.
    """
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & F.col(id_).isNotNull()).where(~unfit)
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.select(F.col(id_).cast("long").alias("id"), values.alias("values")).distinct()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to `width`."""
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(query: np.ndarray, bounds: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids for a query with their best scores, best first, ties to the smaller id."""
    order = np.argsort(-bounds)
    best_ids, best_scores, at, size = ids[:0], np.zeros(0, np.int64), 0, FIRST_CHUNK
    while at < len(order) and (len(best_ids) < k or bounds[order[at]] >= best_scores[-1]):
        chunk = order[at : at + size]
        best_ids = np.concatenate([best_ids, ids[chunk]])
        best_scores = np.concatenate([best_scores, rows[chunk] @ query])
        keep = np.lexsort((best_ids, -best_scores))
        keep = keep[np.sort(np.unique(best_ids[keep], return_index=True)[1])[:k]]
        best_ids, best_scores = best_ids[keep], best_scores[keep]
        at, size = at + size, 2 * size
    return best_ids, best_scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of every query with vectors of other ids.

    Both tables have id and values (array of long, small enough that products fit
    in a long); of an id's several vectors the best match counts; shorter vectors count as filled up with zeros. With
    fewer than k other vectors all are returned. Pivots are a sample of `pivots`
    vectors; they affect the speed alone.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    n_queries = queries.count()
    width = max(width or 0, queries.agg(F.max(F.size("values"))).first()[0] or 0)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    table = np.zeros((len(chosen) + 1, width))  # the last is the origin, whose distances are the norms
    for i, row in enumerate(chosen):
        table[i, : len(row["values"])] = row["values"]
    candidate_blocks, query_blocks = -(-n // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("id", "values", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every.alias(other)).select("id", "values", "c", "q")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asked.num_rows and held.num_rows:
            rows, ids = _matrix(held["values"], width), held["id"].to_numpy()
            far, squares = _distances(rows, table), (rows.astype(np.float64) ** 2).sum(1)
            query_rows = _matrix(asked["values"], width)
            for id_, query, distances in zip(asked["id"].to_pylist(), query_rows, _distances(query_rows, table), strict=True):
                both = squares + float(distances[-1]) ** 2
                apart = np.abs(far - distances).max(1)
                bounds = (both - apart**2) / 2 + 0.5 + 1e-9 * both  # beyond rounding errors
                others = ids != id_
                best = _best(query, bounds[others], rows[others], ids[others], k) if not others.all() else _best(query, bounds, rows, ids, k)
                out += zip([id_] * len(best[0]), *(x.tolist() for x in best), strict=True)
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    asked = dealt(queries, "q", query_blocks, "c", candidate_blocks)
    held = dealt(vectors, "c", candidate_blocks, "q", query_blocks)
    found = asked.groupBy("c", "q").cogroup(held.groupBy("c", "q")).applyInArrow(compare, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    vectors = written(quantised(read(spark, folder, "embeddings"), "vec_id", "embedding"), "search-vectors")
    return top_k(vectors, vectors.where("id % 50 = 0"))
