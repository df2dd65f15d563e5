"""Token alignment against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from bisect import bisect
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crmlens.llm import alignment
from crmlens.llm.packing import tokenizer_definition
from crmlens.llm.pieces import piece_model

ODD = ["a", "don't", " ", "  ", "    ", "\n", "\t", "\n ", " \n", "é", "12", "!!", "<|endoftext|>", "</s>", "日本語", "\x1c", "\x00", "wording", "tokenizer", "🙂", "z" * 40, "　"]


def plain(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text."""
    a, b = Tokenizer.from_str(tokenizer_definition()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    a.encode_special_tokens = True
    bytes_a, documents, found = alignment.token_bytes(a.get_vocab()), defaultdict(set), []
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for n, text in enumerate(texts):
        groups = []
        if text:
            data = (" " + text).encode()
            sides = [(a.encode(" " + text, add_special_tokens=False).ids, bytes_a.get), (b.encode(text), bytes_b)]
            if all(b"".join(map(of, ids)) == data for ids, of in sides):
                ends = [np.cumsum([len(of(i)) for i in ids]).tolist() for ids, of in sides]
                low = 0
                for high in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([ids[bisect(end, low) : bisect(end, high)] for (ids, _), end in zip(sides, ends)])
                    low = high
        found.append(groups)
        for x, y in groups:
            for i in x:
                for j in y:
                    documents[i, j].add(n)
    best = defaultdict(int)
    for (i, _), held in documents.items():
        best[i] = max(best[i], len(held))
    out = []
    for groups in found:
        links = [(i, len(documents[i, j])) for x, y in groups for i in x for j in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        sides = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        out.append((*sides, len(groups), len(links), sum(n == best[i] for i, n in links), sum(n for _, n in links), text))
    return out


@pytest.mark.parametrize("links", [1 << 21, 50])
def test_alignment_equals_a_plain_version(spark, monkeypatch, links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", links)
    rng = random.Random(1)
    texts = [None, "", " ", "▁", "a ▁b", "same text", "same text", "the the the " * 500, "long" * 3000, *("".join(rng.choices(ODD, k=rng.randint(1, 60))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = alignment.written(alignment.alignment_index(docs, tokenizer_definition(), piece_model()), "index")
    rows = alignment.document_scores(index, alignment.pair_counts(index)).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups or "") for r in rows] == plain(texts)
    assert index.where("a is not null").selectExpr("sum(links)").first()[0] == sum(r.n_links for r in rows)
    assert alignment.document_scores(index.limit(0), alignment.pair_counts(index.limit(0))).count() == 0


def test_bitmaps():
    few, many = np.array([0, 7, 65535]), np.arange(0, 65536, 3)
    places, owners = alignment.expanded([alignment.compressed(x) for x in (few, many, few[:0])])
    assert places[owners == 0].tolist() == few.tolist() and places[owners == 1].tolist() == many.tolist()
    assert len(alignment.compressed(many)) == alignment.PLAIN_BYTES and not (owners == 2).any()


def test_lists_of_places_are_compressed_together():
    few, many = np.array([0, 7, 65535]), np.arange(0, 65536, 3)
    for lists in ([few, few[:1]], [few, many, few[:1]]):
        cuts = np.cumsum([0, *map(len, lists)])
        assert alignment.all_compressed(np.concatenate(lists), cuts).to_pylist() == [alignment.compressed(x) for x in lists]


def test_few_chunks_are_aligned_at_once():
    """What the tokenizers return for a chunk is far larger than what is kept of it."""
    aligner, sizes = alignment.Aligner(tokenizer_definition(), piece_model()), []
    encode = aligner.b.plain.encode
    aligner.b.plain.encode = lambda chunks, **options: sizes.append(len(chunks)) or encode(chunks, **options)
    words = [f"w{i}" for i in range(20_000)]
    places = aligner.places(" ".join(words))
    aligner.learn()
    assert sum(sizes) == len(words) and max(sizes) <= 1 << 13
    assert len(aligner.groups) == len(words) and aligner.counts[places, 4].all()


def test_memory_does_not_grow_with_the_number_of_words():
    """Every word is a new one, so what is known of words has to be dropped on the way."""
    index, peaks = alignment._indexer(tokenizer_definition(), piece_model()), []
    for n in (150, 400):
        texts = [" ".join(f"w{i}x{j}" for j in range(600)) for i in range(n)]
        rows = pa.record_batch({"id": pa.array(range(n), pa.int64()), "doc_id": pa.array(range(n), pa.int64()), "text": texts})
        tracemalloc.start()
        assert sum(b.num_rows - b.column("doc_id").null_count for b in index(iter([rows]))) == n
        peaks.append(tracemalloc.get_traced_memory()[1] >> 20)
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0], peaks


def test_checksums_of_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    expected = [(d.doc_id, *x[:6], x[6] and hashlib.sha256(x[6].encode()).hexdigest()) for d, x in zip(docs, plain([d.text for d in docs]))]
    assert [tuple(r) for r in alignment.document_alignment(spark, folder).orderBy("doc_id").collect()] == expected
