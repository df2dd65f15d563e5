"""Language identification by the nearest of several centroids for each language.

A text is a vector of hashed byte n-grams, weighted by how few documents hold
them and scaled to length one. Labelled texts of each language are clustered,
so that prose, tables and shouting in one language can have centres of their
own. A text gets the language of the centroid with the largest cosine, and is
marked as not accepted if even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.llm.hashing import text_slices
from crmlens.llm.tables import read

DIMENSIONS = 4096
GRAMS = (2, 3, 4)
CENTROIDS = 4
MOST_SAMPLED = 500  # labelled texts of each language that its centroids are fitted to
ROUNDS = 10
LEAST_COSINE = 0.15
UNKNOWN = "und"
ROWS = 256

# Letters in lower case, bytes of other scripts as they are, all else as a space.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each hashed n-gram occurs in each text, for some texts at a time."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for first, last in text_slices(texts):
        for low in range(first, last, ROWS):
            part = texts.slice(low, min(ROWS, last - low))
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            data = _FOLD[np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
            owner = np.repeat(np.arange(len(part)), np.diff(offsets))
            counts = np.zeros(len(part) * DIMENSIONS, np.int64)
            for size in GRAMS:
                n = len(data) - size + 1
                if n <= 0:
                    continue
                code = np.full(n, size, np.uint32)
                for i in range(size):
                    code = code * np.uint32(0x9E3779B1) + data[i : i + n]
                code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(20)
                inside = owner[:n] == owner[size - 1 :]
                counts += np.bincount((owner[:n] * DIMENSIONS + code)[inside], minlength=len(counts))
            yield counts.reshape(len(part), DIMENSIONS)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = np.log1p(counts, dtype=np.float32) * weights
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def gram_weights(texts: DataFrame) -> np.ndarray:
    """The logarithm of how rare each n-gram is, over all rows of `texts` (text)."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for counts in gram_counts(batch.column(0)):
                total += (counts > 0).sum(0)
                rows += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, DIMENSIONS), pa.int32()), pa.array([rows, *total.tolist()], pa.int64())], names=["gram", "n"])

    sums = dict(texts.select("text").mapInArrow(held, "gram int, n long").groupBy("gram").agg(F.sum("n")).collect())
    holding = np.array([sums.get(i, 0) for i in range(DIMENSIONS)])
    return np.log((1 + sums.get(-1, 0)) / (1 + holding)).astype(np.float32) + np.float32(0.01)


def fitted(labelled: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray]:
    """(weights, languages, centroids) from rows of doc_id, text and lang.

    N-gram weights come from all rows. Centroids are fitted to at most
    MOST_SAMPLED texts of each language, those with the smallest hashes of their id.
    About twice as many ids are ranked, and the chosen ones, which are as few as the
    texts on which a centroid rests, are broadcast: no other text moves.
    """
    labelled = labelled.where("text is not null and lang is not null")
    weights = gram_weights(labelled)
    place = F.xxhash64("doc_id")
    sizes = labelled.groupBy("lang").agg((2.0 * MOST_SAMPLED / F.count(F.lit(1))).alias("share"))
    near_first = labelled.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(place / 2.0**64 + 0.5 <= F.col("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    ids = F.broadcast(near_first.withColumn("rank", rank).where(F.col("rank") <= MOST_SAMPLED).select("doc_id"))

    def clustered(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        rows = np.concatenate([_vectors(c, weights) for c in gram_counts(table["text"].combine_chunks())])
        centres = rows[np.linspace(0, len(rows) - 1, min(CENTROIDS, len(rows))).astype(int)]
        for _ in range(ROUNDS):
            nearest = (rows @ centres.T).argmax(1)
            sums = np.stack([rows[nearest == i].sum(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        return pa.table([pa.array([table["lang"][0].as_py()] * len(centres)), pa.array([c.astype(np.float32).tobytes() for c in centres])], names=["lang", "centre"])

    sample = labelled.select("doc_id", "text", "lang").join(ids, "doc_id", "left_semi")
    found = sorted(map(tuple, sample.groupBy("lang").applyInArrow(clustered, "lang string, centre binary").collect()))
    return weights, [lang for lang, _ in found], np.array([np.frombuffer(c, np.float32) for _, c in found]).reshape(-1, DIMENSIONS)


def identified(docs: DataFrame, model: tuple[np.ndarray, list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row of `docs` (doc_id, text).

    `score` is the cosine with the nearest centroid. NULL texts and texts
    without a letter are "und" with score 0, as is every text if the model has
    learned no language.
    """
    weights, languages, centres = model

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for counts in gram_counts(batch.column(1)):
                cosines = _vectors(counts, weights) @ centres.T if languages else np.zeros((len(counts), 1))
                names += [languages[i] if languages else UNKNOWN for i in cosines.argmax(1)]
                scores += np.clip(cosines.max(1), 0, 1).astype(float).tolist()
            known = np.asarray(batch.column(2))
            names = [n if k else UNKNOWN for n, k in zip(names, known, strict=True)]
            scores = np.where(known, scores, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(scores >= LEAST_COSINE)], names=["doc_id", "lang_pred", "score", "accepted"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), has_letter.alias("has_letter"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read(spark, folder, "documents")
    out = identified(docs, fitted(docs.where(~held_out(F.col("doc_id")))))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
