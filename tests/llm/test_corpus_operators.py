"""Search, language, packing, archives, mixing and sharding. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crmlens.llm import archives, language, mixing, packing, search, sharding


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(300)]
    rows += [(300, None), (301, [0.1, None]), (302, [float("nan")]), (303, [float("inf")]), (304, []), (305, rows[0][1]), (306, rows[0][1])]
    vectors = search.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    whole = {i: np.floor(256 * np.array((v + [0.0] * 8)[:8])).astype(int) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    found = search.top_k(vectors, vectors.where("id % 50 = 0")).orderBy("query_id", "rank").collect()
    expected = []
    for q in sorted(i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_rows_with_equal_ids_are_one_vector(spark):
    rows = [(50, [1.0]), (50, [1.0]), (1, [0.5]), (2, [0.25]), (2, [0.75]), (None, [1.0])]
    vectors = search.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = search.top_k(vectors, vectors.where("id = 50")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(50, 1, 2, 192 * 256), (50, 2, 1, 128 * 256)]


def test_best_of_several_vectors_with_one_id_counts(spark):
    rows = [(50, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.25, 9.0]), (3, [-1.0, 5.0]), (3, [-2.0, 7.0])] + [(4, [0.75, -x / 4]) for x in range(9)] + [(4, [0.875, -9.0]), (4, [1.0, -9.0]), (4, [-3.0, 0.0]), (5, [-1.0, 0.0]), (5, [0.125, -1.0]), (5, [0.0, 3.0]), (5, [0.125, -2.0])]
    vectors = search.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = search.top_k(vectors, vectors.where("id = 50"), k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(4, 65536), (1, 32768), (2, 16384), (5, 8192), (3, -65536)]


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = language.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows) > 0


def test_texts_without_letters_have_no_language(spark):
    texts = [(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "hello there", "x"), (5, "hello you", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identified(docs, language.fitted(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "x", 5: "x"}
    assert language.identified(docs, language.fitted(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_chunked_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    whole, chunked = Tokenizer.from_str(definition), packing.ChunkTokenizer(definition)
    rng = random.Random(0)
    pieces = ["a", "don't", " ", "  ", "\n", "\t", " ", "　", "é", "12", "!!", "<|endoftext|>", "日本", "\x1c", "word", "...", "'s"]
    for text in ["", " ", "a b", *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(2000))]:
        assert chunked.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_restore_every_document(spark):
    texts = {1: None, 2: "", 3: "short text", 4: "many words here " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    definition = packing.tokenizer_definition()
    rows = packing.packed(docs, definition).orderBy("doc_id", "start").collect()
    tokenizer = packing.ChunkTokenizer(definition)
    for doc_id, text in texts.items():
        own = [r for r in rows if r.doc_id == doc_id]
        assert b"".join(r.ids for r in own) == np.append(tokenizer.encode(text or ""), 1).astype("<u4").tobytes()
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert all(r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length <= 8192 for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é日本</p>\r\n\r\nWARC/1.1\r\n" * 3000
    pages = [(1, "http://a.example/ x", long), (2, None, long), (3, "http://b.example", None), (4, "u", "small"), (5, "u", "small"), (6, "u", "0\r\n\r\n" * 400)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(df, f"{tmp_path}/warc")
    rows = {r.record_id.rpartition(":")[0]: r for r in archives.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(rows) == 6 and all(r.complete for r in rows.values())
    for page_id, _, html in pages[1:]:
        assert bytes(rows[f"urn:page:{page_id}"].payload).decode() == (html or "")
    first = rows["urn:page:1"]
    assert (first.record_type, first.refers_to, first.payload, first.payload_length) == ("revisit", rows["urn:page:2"].record_id, None, len(long.encode()))


def test_archives_keep_rows_that_share_an_id(spark, tmp_path):
    a, b = "a" * 20_000, "b" * 20_000
    pages = [(5, "u", a), (9, "u", a), (5, "u", b), (5, "u", a), (7, "u", b), (7, "u", b), (None, "u", "c" * 20_000), (None, None, None)]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    rows = archives.read_archives(spark, f"{tmp_path}/warc").collect()
    assert all(r.complete for r in rows)
    found = sorted((r.record_id.split(":")[2], r.record_type, (r.refers_to or "::").split(":")[2], r.payload_length, bytes(r.payload or b"")[:1]) for r in rows)
    assert found == [
        ("", "response", "", 0, b""),
        ("", "response", "", 20_000, b"c"),
        ("5", "revisit", "7", 20_000, b""),
        ("5", "revisit", "9", 20_000, b""),
        ("5", "revisit", "9", 20_000, b""),
        ("7", "response", "", 20_000, b"b"),
        ("7", "response", "", 20_000, b"b"),
        ("9", "response", "", 20_000, b"a"),
    ]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 5], [0, 10, 0], [], [7]])
def test_targets_share_all_words(sizes):
    goals = mixing.targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert sum(goals) == pytest.approx(sum(sizes))
    assert all(g <= 3 * s for g, s in zip(goals, sizes))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * i % 400), ("b", "a", None)[i % 3], "clash") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    total = sum(1 + i * i % 400 for i in range(900))
    taken = {r.source: r.n for r in mixed.selectExpr("source", "length(text) / 2 as n").groupBy("source").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()}
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        assert taken[source] == pytest.approx(total * weight / 8, rel=0.02)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = [(i * 7 % 1001, "clash") for i in range(1001)] + [(5, "clash"), (None, None)]
    df = spark.createDataFrame(rows, "id long, slot string")
    found = sharding.shuffled_shards(df, ["id"], 40, seed=3).collect()
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 1003 and set(map(len, shards.values())) == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.shuffled_shards(df.limit(0), ["id"], 40).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 100, 4097])
def test_permutation_and_its_inverse(n):
    rows = np.arange(n)
    placed = sharding.permuted(rows, n, 9)
    assert sorted(placed) == rows.tolist()
    assert (sharding.permuted(placed, n, 9, inverse=True) == rows).all()
