"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both tokenizers encode a text with a space in front. Where tokens of both end at one
byte, the text is cut into groups, and every token of a group is linked with every
one of the other tokenizer. Each pair of linked ids has a posting list: a bitmap of the
documents that hold it, in blocks of up to 65,536, kept as plain bits or as sorted
places, whichever is smaller. How often a document holds a pair is kept in further
bitmaps, one for each binary digit. Set bits give a pair's documents and links in
the corpus, and the lists take these counts back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.llm.chunks import Numbered, Ragged, chunks, places_of
from crmlens.llm.hashing import text_slices
from crmlens.llm.packing import ranked_encoder, tokenizer_definition
from crmlens.llm.pieces import SPACE, PieceEncoder, piece_model
from crmlens.llm.tables import read, written

BLOCK_LINKS = 1 << 20
BLOCK_DOCUMENTS = 1 << 16
SLICE_DOCUMENTS = 1 << 13
SLICE_TEXT = 1 << 19  # bytes
LEARNT_CHUNKS = 1 << 11  # aligned at once: the tokenizers' results take far more memory than what is kept of them
STORE_CHARS = 1 << 23  # less than other stores of chunks, as groups and pairs are kept with each
LARGE_GROUP = 1 << 10  # links of a group whose equal pairs are counted before they are listed
PLAIN_BYTES = BLOCK_DOCUMENTS // 8

INDEX_DDL = "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, holders binary, digits array<binary>, documents long, links long"
INDEX = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("holders", pa.binary()), ("digits", pa.list_(pa.binary())), ("documents", pa.int64()), ("links", pa.int64()),
])


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in INDEX], schema=INDEX)


def compressed(places: np.ndarray) -> bytes:
    """A bitmap of sorted places below BLOCK_DOCUMENTS: the places themselves, or plain bits if there are many."""
    if 2 * len(places) < PLAIN_BYTES:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCUMENTS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def all_compressed(places: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bitmaps of several lists of places, which lie one after the other between `cuts`."""
    if 2 * np.diff(cuts).max(initial=0) < PLAIN_BYTES:
        return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((2 * cuts).astype(np.int32)), pa.py_buffer(places.astype("<u2"))])
    return pa.array([compressed(places[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


def expanded(bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(places, owners): all places set in the bitmaps, and the number of each one's bitmap."""
    plain = [i for i, b in enumerate(bitmaps) if len(b) == PLAIN_BYTES]
    few = [b"" if len(b) == PLAIN_BYTES else b for b in bitmaps]
    places, owners = [np.frombuffer(b"".join(few), "<u2").astype(np.int64)], [np.repeat(np.arange(len(few)), [len(b) // 2 for b in few])]
    for i in plain:
        places.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[i], np.uint8))))
        owners.append(np.full(len(places[-1]), i))
    return np.concatenate(places), np.concatenate(owners)


def token_bytes(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of a byte-level vocabulary's tokens. It writes printable bytes as themselves and the others, in order, as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if all(c in byte_of for c in token)}


def _pairs_within(ca: np.ndarray, cb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): all pairs of the a and b tokens of each group, whose numbers of tokens are given; tokens are counted over all groups."""
    of_a = np.repeat(cb, ca)  # partners of every a token
    i = np.repeat(np.arange(len(of_a)), of_a)
    first = np.repeat(places_of(cb)[:-1], ca)
    return i, np.arange(len(i)) - np.repeat(places_of(of_a)[:-1] - first, of_a)


class Aligner:
    """Aligns texts chunk by chunk, each distinct chunk once.

    Chunks are words with the space before them, where neither tokenizer has a
    token across; for a piece model that changes texts or joins words, they are
    whole texts.
    """

    def __init__(self, definition: str, model: bytes):
        from tokenizers import Tokenizer

        a, self.b = Tokenizer.from_str(definition), PieceEncoder(model)
        a.encode_special_tokens = True  # their strings in a text are ordinary text
        ranked = ranked_encoder(definition) if all(t.special for t in a.get_added_tokens_decoder().values()) else None
        self.encode_a = (lambda new: list(map(ranked.encode_ordinary, new))) if ranked else lambda new: [e.ids for e in a.encode_batch_fast(new, add_special_tokens=False)]
        pieces = self.b.own.id_to_piece(list(range(self.b.own.vocab_size())))
        bytes_a = token_bytes(a.get_vocab())
        bytes_a = [bytes_a.get(i, b"") for i in range(a.get_vocab_size())]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.own.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes = [np.array([*x, None], object)[:-1] for x in (bytes_a, bytes_b)]
        self.sizes = [np.array(list(map(len, x))) for x in (bytes_a, bytes_b)]
        # Every id as written before another one of its group, and as its side's last one.
        self.written = np.array([f"{i}{mark}" for x, marks in ((bytes_a, ",|"), (bytes_b, ",;")) for mark in marks for i in range(len(x))], object)
        self.written_sizes = np.array(list(map(len, self.written)))
        self.by_word = self.b.by_word and self.b.normalise.only_marks_spaces
        self.clear()

    def clear(self) -> None:
        self.chunks = Numbered(STORE_CHARS)
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)
        self.pairs, self.large, self.more = Ragged(np.int64), Ragged(np.int64), Ragged(np.int64)

    def places(self, text: str) -> np.ndarray:
        """The numbers of a text's chunks."""
        return self.chunks.of(chunks(" " + text, " ") if self.by_word else [" " + text])

    def learn(self) -> None:
        """Align the chunks asked for since the last time."""
        new, self.chunks.new = self.chunks.new, []
        for at in range(0, len(new), LEARNT_CHUNKS):
            self._align(new[at : at + LEARNT_CHUNKS])

    def _align(self, new: list[str]) -> None:
        found = [
            self.encode_a(new),
            self.b.plain.encode([c.replace(" ", SPACE) for c in new], num_threads=1) if self.by_word else self.b.own.encode([c[1:] for c in new], num_threads=1),
        ]
        counts = np.zeros((len(new), 5), np.int64)
        counts[:, 4] = same = self._same(new, found)
        if not same.all():
            found = [[ids if s else [] for ids, s in zip(x, same, strict=True)] for x in found]
        ids, owners, ends = [], [], []
        for k, lists in enumerate(found):
            counts[:, k] = list(map(len, lists))
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64, int(counts[:, k].sum())))
            owners.append(np.repeat(np.arange(len(new)), counts[:, k]))
            ends.append(np.cumsum(self.sizes[k][ids[k]]))
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        in_group = [np.bincount(g, minlength=len(cuts)) for g in group]
        owner = owners[0][places_of(in_group[0])[:-1]] if len(cuts) else cuts
        counts[:, 2] = np.bincount(owner, minlength=len(new))
        links = in_group[0] * in_group[1]
        np.add.at(counts[:, 3], owner, links)
        self.counts = np.concatenate([self.counts, counts])
        self._add_pairs(len(new), ids, group, in_group, owner, links)

        last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in group]
        shown = np.concatenate([ids[0] + last[0] * len(self.sizes[0]), 2 * len(self.sizes[0]) + ids[1] + last[1] * len(self.sizes[1])])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        text = "".join(self.written[shown[order]].tolist())
        sizes = np.bincount(np.concatenate(owners), self.written_sizes[shown], len(new)).astype(np.int64)
        bounds = places_of(sizes).tolist()
        self.groups += [text[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _same(self, new: list[str], found: list[list[list[int]]]) -> np.ndarray:
        """For each chunk whether both tokenizers keep its bytes."""
        joined = [b"".join(table[np.fromiter(chain.from_iterable(lists), np.int64)].tolist()) for table, lists in zip(self.bytes, found, strict=True)]
        if joined[0] == joined[1] == "".join(new).encode() and not any(SPACE in c for c in new):
            return np.ones(len(new), bool)
        data = [c.encode() for c in new]
        return np.array([all(b"".join(table[np.array(ids, np.int64)].tolist()) == d for table, ids in zip(self.bytes, x, strict=True)) for d, *x in zip(data, *found, strict=True)])

    def _add_pairs(self, n: int, ids: list[np.ndarray], group: list[np.ndarray], in_group: list[np.ndarray], owner: np.ndarray, links: np.ndarray) -> None:
        """Store the linked pairs of n chunks, each as a * (number of b ids) + b; large groups list a pair once, and how many more of it they have apart."""
        width, large = len(self.sizes[1]), links > LARGE_GROUP
        ca, cb = (np.where(large, 0, c) for c in in_group)
        i, j = _pairs_within(ca, cb)
        a, b = (x[~large[g]] for x, g in zip(ids, group, strict=True))
        pairs, owners = [a[i] * width + b[j]], [np.repeat(owner, ca * cb)]
        more, none = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        for k in np.flatnonzero(large):
            (a, na), (b, nb) = (np.unique(x[slice(*np.searchsorted(g, [k, k + 1]))], return_counts=True) for x, g in zip(ids, group, strict=True))
            pairs.append((a[:, None] * width + b).ravel())
            more.append((na[:, None] * nb).ravel() - 1)
            owners.append(np.full(len(a) * len(b), owner[k]))
        for stores, values, of in (((self.pairs,), (pairs,), owners), ((self.large, self.more), ([none, *pairs[1:]], more), [none, *owners[1:]])):
            of = np.concatenate(of)
            order = np.argsort(of, kind="stable") if large.any() else slice(None)
            for store, lists in zip(stores, values, strict=True):
                store.add(np.concatenate(lists)[order], np.bincount(of, minlength=n))

    def postings(self, block: int, documents: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        """The posting lists of a block's documents, given as (place, chunks)."""
        owner = np.repeat([place for place, _ in documents], [len(x) for _, x in documents]).astype(np.int64)
        held = np.concatenate([x for _, x in documents])
        key, large = (store.gathered(held) << 16 | np.repeat(owner, store.lengths(held)) for store in (self.pairs, self.large))
        key.sort()
        first = np.flatnonzero(np.diff(key, prepend=-1))
        times, key = np.diff(first, append=len(key)), key[first]
        np.add.at(times, np.searchsorted(key, large), self.more.gathered(held))
        pair, place = key >> 16, key & 0xFFFF
        cuts = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
        digits: list[list[bytes]] = [[] for _ in cuts[1:]]
        for i in np.unique(np.searchsorted(cuts, np.flatnonzero(times > 1), "right") - 1):  # the times beyond the first
            more, at = times[cuts[i] : cuts[i + 1]] - 1, place[cuts[i] : cuts[i + 1]]
            digits[i] = [compressed(at[more >> k & 1 == 1]) for k in range(int(more.max()).bit_length())]
        names = pair[cuts[:-1]]
        return _rows(
            len(names), block=pa.array(np.full(len(names), block)), a=pa.array(names // len(self.sizes[1])), b=pa.array(names % len(self.sizes[1])), holders=all_compressed(place, cuts),
            digits=pa.array(digits, pa.list_(pa.binary())), documents=pa.array(np.diff(cuts)), links=pa.array(np.add.reduceat(times, cuts[:-1])),
        )


def _indexer(definition: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, place, n_links = Aligner(definition, model), 0, 0, 0
        waiting: list[tuple[int, np.ndarray]] = []
        for batch in batches:
            slices = [(i, min(i + SLICE_DOCUMENTS, end)) for first, end in text_slices(batch.column(2), SLICE_TEXT) for i in range(first, end, SLICE_DOCUMENTS)]
            for first, end in slices:
                rows = batch.slice(first, end - first)
                if waiting and (n_links > BLOCK_LINKS or place + len(rows) > BLOCK_DOCUMENTS or aligner.chunks.full):
                    yield aligner.postings(block, waiting)
                    waiting = []
                if aligner.chunks.full:
                    aligner.clear()
                if not waiting:
                    block, place, n_links = rows.column(0)[0].as_py(), 0, 0
                texts = [aligner.places(t) if t else np.zeros(0, np.int64) for t in rows.column(2).to_pylist()]
                aligner.learn()
                counts, groups = np.zeros((len(rows), 4), np.int64), []
                for i, held in enumerate(texts):
                    found = aligner.counts[held]
                    if len(held) and found[:, 4].all():
                        counts[i] = found[:, :4].sum(0)
                        waiting.append((place + i, held))
                        groups.append("".join([aligner.groups[k] for k in held.tolist()])[:-1])
                    else:
                        groups.append(None)
                numbers = {name: pa.array(counts[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
                yield _rows(len(rows), block=pa.array([block] * len(rows), pa.int64()), place=pa.array(np.arange(place, place + len(rows))), doc_id=rows.column(1), groups=pa.array(groups, pa.string()), **numbers)
                place, n_links = place + len(rows), n_links + int(counts[:, 3].sum())
        if waiting:
            yield aligner.postings(block, waiting)

    return index


def alignment_index(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Documents and posting lists in one table; documents have a `place`, posting lists a pair (a, b).

    `docs` has doc_id and text, `tokenizer` is the definition (JSON text) of a
    byte-level BPE tokenizer and `model` the bytes of a sentencepiece model. `groups`
    writes a document's groups as "a1,a2|b1;a3|b2,b3". NULL and empty texts, and those of
    which one tokenizer loses bytes, have no tokens: counts are 0 and `groups` is
    NULL. Every row is a document of its own. Write the table before using it
    twice, so that blocks keep their numbers.
    """
    rows = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_indexer(tokenizer, model), INDEX_DDL)


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links, best): in how many documents, and how often, a pair is linked; `best` if no other b has more documents with a.

    A document lies in one block, so the blocks' counts add up.
    """
    pairs = index.where("a is not null").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def _returned(postings: pa.Table, counts: pa.Table) -> pa.Table:
    """What a block's posting lists tell its documents: how many links are best ones, and the sum of all links' counts."""
    orders = [np.lexsort((t["b"].to_numpy(), t["a"].to_numpy())) for t in (postings, counts)]
    postings, counts = (t.take(pa.array(o)) for t, o in zip((postings, counts), orders, strict=True))
    weights = np.stack([counts["best"].to_numpy().astype(np.int64), counts["total"].to_numpy()])
    sums = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    digits = postings["digits"].to_pylist()
    layers = [(1, range(len(digits)), postings["holders"].to_pylist())]
    for k in range(max(map(len, digits), default=0)):
        having = [i for i, d in enumerate(digits) if len(d) > k]
        layers.append((1 << k, having, [digits[i][k] for i in having]))
    for times, pairs, bitmaps in layers:
        places, owners = expanded(bitmaps)
        for total, weight in zip(sums, weights, strict=True):
            np.add.at(total, places, times * weight[np.asarray(pairs, np.int64)[owners]])
    told = np.flatnonzero(sums[1])
    return pa.table({"block": pa.array([postings["block"][0].as_py()] * len(told), pa.int64()), "place": pa.array(told, pa.int32()), "n_best": pa.array(sums[0][told]), "count_sum": pa.array(sums[1][told])})


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """The documents of a written index with n_best and count_sum.

    n_best counts links to a partner that shares most documents with the a token, and
    count_sum adds up the documents of every link's pair. Only pairs and their counts
    meet by pair, so a frequent one costs a few bytes for each block.
    """
    postings = index.where("a is not null")
    told = postings.select("block", "a", "b").join(counts.select("a", "b", F.col("documents").alias("total"), "best"), ["a", "b"])
    lists = postings.select(*(F.col(c).alias(c) for c in ("block", "a", "b", "holders", "digits")))
    found = lists.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_returned, "block long, place int, n_best long, count_sum long")
    documents = index.where("place is not null").drop("a", "b", "holders", "digits", "documents", "links")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}
    return documents.join(found, ["block", "place"], "left").withColumns(zero).drop("block", "place")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, weighed by the whole corpus."""
    index = alignment_index(read(spark, folder, "documents"), tokenizer_definition(), piece_model())
    checksum = F.when(F.col("place").isNotNull(), F.coalesce(F.sha2("groups", 256), F.lit("")))
    index = written(index.withColumn("groups_sha256", checksum).drop("groups"), "alignment-index")
    counts = written(pair_counts(index), "alignment-pairs")
    return document_scores(index, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
