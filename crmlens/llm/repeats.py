"""Removing passages that occur earlier in the corpus, found by recompression.

In every round of recompression, neighbouring symbols of the word sequence
that form a (left, right) pair get one new name. A symbol's side and the
new name are hashes of the symbols' own names, so equal passages are named
alike everywhere without a table of names, and a run of one word, whose
symbols are all on one side, stays as it is. Symbols over a round's length limit
are not paired any more. Where a symbol of the last round starts thus depends
on at most MARGIN words on either side, and every window of WINDOW words
holds such a start with its surroundings.

The surroundings of symbol starts that several places share, in one group of documents or
in several, reveal which windows can repeat. Only those are then compared as whole windows, and of the
places with equal words the first keeps them.

Documents are dealt into groups by ranges of their keys, in which numpy works
on all words at once. A group tells a bucket each distinct hash once, so a
passage in very many documents costs as many entries as there are groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from crmlens.llm.hashing import mix, window_hashes, word_hashes, word_spans
from crmlens.llm.tables import WHITE, WHITE_PATTERN, fresh_name, read

WINDOW = 20
LENGTH_LIMITS = (1, 1, 2, 3)  # of the symbols that a round may pair, in words
MARGIN = sum(LENGTH_LIMITS)
GROUP_BYTES = 8 << 20

PACKET = pa.schema([("bucket", pa.int32()), ("group", pa.int32()), ("hashes", pa.binary())])
PACKET_DDL = "bucket int, group int, hashes binary"


def symbol_starts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word positions where symbols of the last round start; none reaches over the ends of texts."""
    first = np.zeros(len(words) + 1, bool)
    first[bounds] = True
    names, starts, lengths = words, np.arange(len(words)), np.ones(len(words), np.int64)
    for number, limit in enumerate(LENGTH_LIMITS, 1):
        right = mix(names + np.uint64(number)) >> np.uint64(63) == 1
        short = lengths <= limit
        pair = np.flatnonzero((short & ~right)[:-1] & (short & right & ~first[starts])[1:])
        names, lengths = names.copy(), lengths.copy()
        names[pair] = mix(names[pair] * np.uint64(3) + names[pair + 1])
        lengths[pair] += lengths[pair + 1]
        stay = np.ones(len(names), bool)
        stay[pair + 1] = False
        names, starts, lengths = names[stay], starts[stay], lengths[stay]
    return starts


def _text_of(bounds: np.ndarray, n: int) -> np.ndarray:
    """The number of the text that each of n words belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]


def _surroundings(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes of MARGIN words on both sides of every symbol start that has them, and 0 at all other positions."""
    out = np.zeros(len(words), np.uint64)
    hashes = window_hashes(words, 2 * MARGIN)
    text, starts = _text_of(bounds, len(words)), symbol_starts(words, bounds)
    starts = starts[(starts >= MARGIN) & (starts + MARGIN <= len(words))]
    starts = starts[text[starts - MARGIN] == text[starts + MARGIN - 1]]
    out[starts] = hashes[starts - MARGIN] | np.uint64(1)
    return out


def _windows(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of all windows of WINDOW words within one text."""
    hashes, text = window_hashes(words, WINDOW), _text_of(bounds, len(words))
    starts = np.flatnonzero(text[: len(hashes)] == text[WINDOW - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return starts, hashes[starts]


def _around(at: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions start a window that holds one of the symbol starts `at` with its surroundings."""
    change = np.zeros(n + 2, np.int64)  # such a window begins MARGIN to WINDOW - MARGIN words before the start
    np.add.at(change, np.maximum(at - (WINDOW - MARGIN), 0), 1)
    np.add.at(change, at - MARGIN + 1, -1)
    return np.cumsum(change) > 0


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _packets(group: int, hashes: np.ndarray, buckets: int, kind: type) -> pa.Table:
    """Distinct hashes dealt to buckets by their upper half; `kind` is uint64, or uint32 for the lower half alone."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, hashes = bucket[order], hashes[order].astype(kind)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [x.tobytes() for x in np.split(hashes, cuts[1:])] if len(cuts) else []
    return pa.table([pa.array(bucket[cuts], pa.int32()), pa.array([group] * len(parts), pa.int32()), pa.array(parts, pa.binary())], schema=PACKET)


def _words_of(table: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    data, starts, ends, bounds = word_spans(table[text].combine_chunks())
    return word_hashes(data, starts, ends), bounds


def _seen_elsewhere(kind: type, first_too: bool):
    """Of a bucket's packets, the hashes that several groups sent: to each of them, or to all but the first."""

    def answer(table: pa.Table) -> pa.Table:
        packets = [np.frombuffer(x, kind) for x in table["hashes"].to_pylist()]
        groups = np.repeat(table["group"].to_numpy(), [len(x) for x in packets])
        hashes = np.concatenate(packets)
        order = np.lexsort((groups, hashes))
        hashes, groups = hashes[order], groups[order]
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        if first_too:
            again[:-1] |= again[1:]
        hashes, groups = hashes[again], groups[again]
        order = np.argsort(groups, kind="stable")
        hashes, groups = hashes[order], groups[order]
        cuts = np.flatnonzero(np.diff(groups, prepend=-1))
        parts = [x.tobytes() for x in np.split(hashes, cuts[1:])] if len(cuts) else []
        bucket = table["bucket"][0].as_py()
        return pa.table([pa.array([bucket] * len(parts), pa.int32()), pa.array(groups[cuts], pa.int32()), pa.array(parts, pa.binary())], schema=PACKET)

    return answer


def _among(values: np.ndarray, sorted_: np.ndarray) -> np.ndarray:
    if not len(sorted_):
        return np.zeros(len(values), bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)] == values


def _grouped(docs: DataFrame, order: str, text: str, group: str) -> tuple[DataFrame, int]:
    """`docs` with the number of the key range each row is in, of about GROUP_BYTES of text each, and the ranges' count."""
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(2**63)))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = -(-size // GROUP_BYTES) or 1
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], max(10_000, 10 * n))).first()[0] if n > 1 else []
    splits = np.unique(np.array(cuts or [], np.int64))
    number = F.pandas_udf(lambda keys: pd.Series(np.searchsorted(splits, keys.to_numpy(), "right").astype(np.int32)), IntegerType())
    return docs.withColumn(group, number(key)), n


def without_repeats(docs: DataFrame, order: str = "doc_id", text: str = "text", counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and its numbers of words and of removed words in the columns `counts`.

    A word goes when it lies in a window of 20 words that also starts earlier:
    in a row with a smaller `order` (a long; NULL comes first), or earlier in the
    same text. Rows with equal `order` follow each other in any order. What stays
    of a text keeps its white space between words; a text without repeats stays
    as it is, NULL included. Columns called like `counts` are replaced. Texts may be of any length.
    """
    docs = docs.drop(*counts)
    group = fresh_name(docs, "text_group")
    rows, buckets = _grouped(docs, order, text, group)
    schema = StructType([*docs.schema.fields]).add(counts[0], LongType()).add(counts[1], LongType())
    names = docs.columns

    def ask_surroundings(table: pa.Table) -> pa.Table:
        words, bounds = _words_of(table, text)
        hashes = np.unique(_surroundings(words, bounds))
        return _packets(table[group][0].as_py(), hashes[hashes > 0], buckets, np.uint32)

    def ask_windows(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return PACKET.empty_table()
        words, bounds = _words_of(table, text)
        near = _surroundings(words, bounds)
        at = np.flatnonzero(near)
        short = (near[at] >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | near[at] & np.uint64(0xFFFFFFFF)
        shared = [np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, h in zip(known["bucket"].to_pylist(), known["hashes"].to_pylist(), strict=True)]
        at = at[_among(short, np.sort(np.concatenate(shared)) if shared else short[:0])]
        maybe = _around(at, len(words))
        starts, hashes = _windows(words, bounds)
        return _packets(table[group][0].as_py(), np.unique(hashes[maybe[starts]]), buckets, np.uint64)

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in table.schema if f.name in names} | {c: pa.array([], pa.int64()) for c in counts})
        table = table.take(pc.sort_indices(table[order], null_placement="at_start"))
        texts = table[text].combine_chunks()
        data, word_starts, word_ends, bounds = word_spans(texts)
        words = word_hashes(data, word_starts, word_ends)
        starts, hashes = _windows(words, bounds)
        known = [np.frombuffer(h, np.uint64) for h in earlier["hashes"].to_pylist()]
        again = _among(hashes, np.sort(np.concatenate(known)) if known else hashes[:0])
        near = _surroundings(words, bounds)
        at = np.flatnonzero(near)
        by_hash = np.flatnonzero(_around(at[_repeated(near[at])], len(words))[starts])
        by_hash = by_hash[np.argsort(hashes[by_hash], kind="stable")]
        again[by_hash[1:][hashes[by_hash[1:]] == hashes[by_hash[:-1]]]] = True
        change = np.zeros(len(word_starts) + 1, np.int64)
        np.add.at(change, starts[again], 1)
        np.add.at(change, starts[again] + WINDOW, -1)
        gone = np.cumsum(change)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        n_removed = before[bounds[1:]] - before[bounds[:-1]]
        kept = texts.to_pylist()
        for i in np.flatnonzero(n_removed):
            low, high = bounds[i], bounds[i + 1]
            ends = np.append(word_starts[low + 1 : high], word_ends[high - 1])
            stay = np.repeat(~gone[low:high], ends - word_starts[low:high])
            kept[i] = data[word_starts[low] : ends[-1]][stay].tobytes().decode().rstrip(WHITE)
        columns = {n: pa.array(kept, table.schema.field(text).type) if n == text else table[n] for n in names}
        return pa.table(columns | {counts[0]: pa.array(np.diff(bounds), pa.int64()), counts[1]: pa.array(n_removed, pa.int64())})

    texts = rows.groupBy(group)
    shared = texts.applyInArrow(ask_surroundings, PACKET_DDL).groupBy("bucket").applyInArrow(_seen_elsewhere(np.uint32, True), PACKET_DDL)
    windows = texts.cogroup(shared.groupBy("group")).applyInArrow(ask_windows, PACKET_DDL)
    earlier = windows.groupBy("bucket").applyInArrow(_seen_elsewhere(np.uint64, False), PACKET_DDL)
    return texts.cogroup(earlier.groupBy("group")).applyInArrow(cut, schema)


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut, in the same columns.

    Those of which nothing stays are dropped, such as later copies of a text; those that
    had no words, NULL and empty texts, are kept.
    """
    total, removed = fresh_name(docs, "words_before"), fresh_name(docs, "words_removed")
    cut = without_repeats(docs, counts=(total, removed))
    return cut.where((F.col(removed) < F.col(total)) | (F.col(total) == 0)).select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a checksum of the rest."""
    cut = without_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), WHITE_PATTERN, " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
