"""SentencePiece encoding that tells where in the text every piece comes from.

A text is normalised by the model's own compiled character map: at every place
the longest string that the map knows is replaced. For each byte of the result
the source bytes that it stands for are recorded, so that every piece found
afterwards is projected back to a span of the original bytes. The pieces come from
the sentencepiece library, which gets the normalised text with its own
normalisation switched off.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.chunks import Numbered, Ragged, chunks, places_of
from crmlens.llm.hashing import text_slices
from crmlens.llm.tables import read

SPACE = "▁"  # stands for a space inside pieces
BPE = 2  # the number of the model type in a model file

# Appended to a model file: no character map, no space in front, no trimming, no marks for spaces.
AS_IT_IS = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])

SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("decoded", pa.string())])


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value, shift = 0, 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of strings, then their replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64) if size else np.zeros(0, np.int64)
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _below(units: np.ndarray) -> np.ndarray:
        """The offsets of the units' children."""
        return units >> 10 << ((units & 512) >> 6)

    def longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte the length of the longest known string that begins there, or 0, and where its replacement lies."""
        lengths, values = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        at = np.arange(len(data) if len(self.units) else 0)
        node, step = np.full(len(at), self._below(self.units[:1]).sum()), 0
        while len(at):
            byte = data[at + step].astype(np.int64)
            node ^= byte
            unit = self.units[node]
            goes_on = unit & 0x800000FF == byte
            at, unit = at[goes_on], unit[goes_on]
            node, step = node[goes_on] ^ self._below(unit), step + 1
            known = unit >> 8 & 1 == 1
            lengths[at[known]] = step
            values[at[known]] = self.units[node[known]] & 0x7FFFFFFF
            inside = at + step < len(data)
            at, node = at[inside], node[inside]
        return lengths, values

    def applied(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes with known strings replaced, and the first and last source byte (exclusive) of each."""
        places = np.arange(len(data))
        lengths, values = self.longest(data)
        out, begins, ends, done = [], [], [], 0
        for at in np.flatnonzero(lengths).tolist():
            if at < done:
                continue
            end, value = at + int(lengths[at]), int(values[at])
            new = self.replacements[value : self.replacements.index(b"\0", value)]
            out += [data[done:at], np.frombuffer(new, np.uint8)]
            begins += [places[done:at], np.full(len(new), at)]
            ends += [places[done:at] + 1, np.full(len(new), end)]
            done = end
        if not done:
            return data, places, places + 1
        return np.concatenate([*out, data[done:]]), np.concatenate([*begins, places[done:]]), np.concatenate([*ends, places[done:] + 1])


class Normaliser:
    """What a model does to a text before it looks for pieces."""

    def __init__(self, settings: bytes):
        values = dict(fields(settings))
        self.map = CharacterMap(values.get(2, b""))
        self.space_before, self.trims, self.marks_spaces = (bool(values.get(n, 1)) for n in (3, 4, 5))
        self.only_marks_spaces = self.space_before and self.marks_spaces and not self.trims and not len(self.map.units)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """(normalised, begins, ends): the source bytes that each byte of the normalised text stands for."""
        data, begins, ends = self.map.applied(np.frombuffer(text.encode(), np.uint8))
        if self.trims:
            ink = data != 32
            stay = ink.copy()
            stay[1:] |= ink[:-1]
            stay[np.flatnonzero(ink)[-1] + 1 if ink.any() else 0 :] = False
            data, begins, ends = data[stay], begins[stay], ends[stay]
        if self.space_before and (len(data) or (text and not self.trims)):
            data, begins, ends = (np.concatenate([np.array([x], a.dtype), a]) for x, a in ((32, data), (0, begins), (0, ends)))
        if self.marks_spaces:
            size = np.where(data == 32, 3, 1)
            marks = (np.cumsum(size) - size)[data == 32]
            data, begins, ends = (np.repeat(a, size) for a in (data, begins, ends))
            for i, byte in enumerate(SPACE.encode()):
                data[marks + i] = byte
        normalised = data.tobytes()
        if self.trims and self.marks_spaces:  # marks that the text itself ends with go too
            while normalised.endswith(SPACE.encode()):
                normalised = normalised[:-3]
        return normalised.decode(), begins[: len(normalised)], ends[: len(normalised)]


class PieceEncoder:
    """Ids and source spans of texts under a sentencepiece model with byte fallback.

    No piece of a BPE model continues behind a word into the next space, so
    words are encoded on their own and each distinct one once; with any other model
    whole texts are. The store of words is emptied when full, which changes no result.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.own, self.plain = (SentencePieceProcessor(model_proto=m) for m in (model, model + AS_IT_IS))
        training, rules = (b"".join(v for n, v in fields(model) if n == number) for number in (2, 3))
        self.normalise = Normaliser(rules)
        every = range(self.own.vocab_size())
        pieces = self.own.id_to_piece(list(every))
        if not any(map(self.own.is_byte, every)):
            raise ValueError("the model needs byte fallback")
        self.sizes = np.array([0 if self.own.is_control(i) else 1 if self.own.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.source_sizes = self.sizes - 2 * np.array([p.count(SPACE) for p in pieces])  # a mark of three bytes for each space
        self.by_word = dict(fields(training)).get(3) == BPE and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self._clear()

    def _clear(self) -> None:
        self.words, self.ids = Numbered(), Ragged(np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(offsets, ids, starts, ends): the pieces of all texts in a row with begin and end ids, which have empty spans, and where each text begins."""
        if self.words.full:
            self._clear()
        places, sources = [], {}
        for i, text in enumerate(texts):
            if self.normalise.only_marks_spaces and SPACE not in text:
                normalised = text and SPACE + text.replace(" ", SPACE)
            else:
                normalised, *sources[i] = self.normalise(text)
            places.append(self.words.of(chunks(normalised, SPACE) if self.by_word else [normalised]))
        self.ids.extend(self.plain.encode(self.words.new, num_threads=1) if self.words.new else [])
        self.words.new = []
        counts = np.array(list(map(len, places)), np.int64)
        words = np.concatenate(places) if places else np.zeros(0, np.int64)
        ids = self.ids.gathered(words)
        bounds = places_of(self.ids.lengths(words))[places_of(counts)]
        ends = places_of(self.source_sizes[ids])
        shift = np.repeat(ends[bounds[:-1]] + 1, np.diff(bounds))  # 1 for the space in front that the text doesn't have
        starts, ends = np.maximum(ends[:-1] - shift, 0), ends[1:] - shift
        for i, (begin_of, end_of) in sources.items():
            part = slice(bounds[i], bounds[i + 1])
            last = np.cumsum(self.sizes[ids[part]])
            starts[part], ends[part] = begin_of[last - self.sizes[ids[part]]], end_of[last - 1]
        offsets = bounds + 2 * np.arange(len(bounds))
        inner = np.ones(offsets[-1], bool)
        inner[offsets[:-1]] = inner[offsets[1:] - 1] = False
        text_ends = [len(t.encode()) for t in texts]
        out = []
        for values, first, last in ((ids, self.own.bos_id(), self.own.eos_id()), (starts, 0, text_ends), (ends, 0, text_ends)):
            whole = np.zeros(len(inner), np.int32)
            whole[inner], whole[offsets[:-1]], whole[offsets[1:] - 1] = values, first, last
            out.append(whole)
        return offsets, *out


def _encoder(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for first, end in text_slices(batch.column(1)):
                offsets, ids, *spans = encoder.encode([text or "" for text in batch.column(1).slice(first, end - first).to_pylist()])
                decoded = [encoder.own.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                packed = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), x) for x in spans]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), packed, *lists, pa.array(decoded, pa.string())], schema=SCHEMA)

    return encode


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """The pieces of every document under a sentencepiece model (the bytes of its file).

    `docs` has doc_id and text; each row gives one row. `ids` holds the ids as
    little-endian unsigned 32-bit numbers with the begin and end ids, `starts` and
    `ends` the span of each in the text's UTF-8 bytes, and `decoded` the text that the
    ids stand for. A character that becomes several pieces is in the span of each.
    NULL and empty texts have the begin and end ids alone; texts are encoded
    whole, however long.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_encoder(model), "doc_id long, ids binary, starts array<int>, ends array<int>, decoded string")


def piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model file; by default the 32k BPE model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's ids, and a checksum of what they decode to."""
    rows = encoded(read(spark, folder, "documents"), piece_model())
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
