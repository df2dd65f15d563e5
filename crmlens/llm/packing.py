"""Packing token sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one for each binary digit of the rest.
A piece is a sequence of its own, so none holds tokens of two documents, none
needs padding, and pieces of equal length form a bucket that batches are
drawn from.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.tables import read

MAX_LENGTH = 2048
END_ID = 1
SECTION_CHARS = 1 << 20
CACHED_CHUNKS = 500_000
OUT_BYTES = 8 << 20

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


# How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranked_encoder(definition: str):
    """A faster encoder with the same ids, or None for a tokenizer that isn't plain byte-level BPE in rank order."""
    import tiktoken

    spec = json.loads(definition)
    vocab, merges = spec["model"].get("vocab"), spec["model"].get("merges") or []
    merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in merges]
    before = spec.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer") or merged != sorted(merged):
        return None
    # Vocabularies write printable bytes as themselves and the others, in order, as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class ChunkTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct chunk of text once.

    Chunks begin before a space that follows another character. The
    tokenizer's own splitting always parts there, so the joined ids of the
    chunks are those of the whole text. The store of chunks is emptied when
    full, which costs time but changes no result.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ranked = ranked_encoder(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[k + 1] ends chunk k, ends[0] is 0

    def _learn(self, chunks: list[str]) -> None:
        if self.ranked and not any(token in chunk for token in self.special for chunk in chunks):
            found = [self.ranked.encode_ordinary(chunk) for chunk in chunks]
        else:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        n, lengths = len(self.known), np.fromiter(map(len, found), np.int64, len(found))
        while len(self.ends) < n + len(found) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        at, total = self.ends[n], int(lengths.sum())
        while len(self.ids) < at + total:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[at : at + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        self.ends[n + 1 : n + len(found) + 1] = at + np.cumsum(lengths)
        self.known.update(zip(chunks, range(n, n + len(found)), strict=True))

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        while at < len(text):
            end = at + SECTION_CHARS
            while 0 <= (end := text.find(" ", end)) and text[end - 1].isspace():
                end += 1
            end = len(text) if end < 0 else end
            parts.append(self._section(text[at:end]))
            at = end
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def _section(self, text: str) -> np.ndarray:
        if "  " in text:  # a run of spaces belongs together
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        first, *rest = text.split(" ")
        chunks = [first, *(" " + x for x in rest)] if first else [" " + x for x in rest]
        if len(self.known) > CACHED_CHUNKS:
            self._clear()
        if new := list({x: None for x in chunks if x not in self.known}):
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        starts, lengths = self.ends[which], self.ends[which + 1] - self.ends[which]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, longest first, that sum to n; only the longest may repeat."""
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if n % longest >> k & 1]


def _packer(definition: str, longest: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(definition)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
                    start += length
                    held += 4 * length
                    if held >= OUT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    return pack


def packed(docs: DataFrame, tokenizer: str, longest: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The token pieces of every document, each a sequence of its own.

    `docs` has doc_id and text; `tokenizer` is the definition (JSON text) of a
    byte-level BPE tokenizer and `longest` a power of two. `ids` holds a
    piece's ids as little-endian unsigned 32-bit numbers, `bucket` is the base-2
    logarithm of its length. NULL and empty texts give the end id alone;
    repeated rows are packed each on their own; an empty table gives no piece.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_packer(tokenizer, longest, end_id), PIECE_SCHEMA)
    return pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "bucket": F.round(F.log2("length")).cast("int")}
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences to a new folder with a subfolder for each length."""
    pieces.write.partitionBy("bucket").parquet(path)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the 50k byte-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return packed(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return packed_digests(read(spark, folder, "documents"), tokenizer_definition())
