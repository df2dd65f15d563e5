"""Operators on texts against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from crmlens.llm import licenses, neardup, quality, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, host string, row_number int"
VOCABULARY = [f"w{i}" for i in range(400)] + ["Ünï", "日本", "a", "B"]


def made(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], 0, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def corpus(seed=1):
    rng = random.Random(seed)
    draw = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    base, passage = draw(120), draw(60)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base) for _ in range(60)]
    shared = [" ".join(draw(30) + passage + draw(40)) for _ in range(50)]
    odd = [None, "", " \t\r\n", "one", "one", "ONE", "x " * 300, "ab cd " * 100, "line a\nline a\n\nline a\r\nb", " ".join(draw(20_000)), " ", "wort " + "z" * 5000]
    return near + [near[0]] * 40 + shared + odd + [" ".join(draw(200)) for _ in range(30)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(spark):
    texts = corpus()
    sets = []
    for t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(made(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert neardup.distinct_documents(made(spark, texts)).columns == made(spark, []).columns


def test_near_duplicates_around_the_sketch_size(spark):
    texts = []
    for i in range(600):
        w = [f"p{i}w{k}" for k in range(45)]
        short, more = 34 + i % 2, 9 + i % 2  # 30 of 39 or 31 of 41 shingles
        texts += [" ".join(w[:short]), " ".join(w[: short + more])]
    found = neardup.near_duplicates(made(spark, texts)).where("kept").collect()
    assert sorted(r.doc_id for r in found) == list(range(0, 1200, 2))


def test_rows_are_judged_whatever_their_id(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (None, "too short"), (1, text("c")), (2, text("c") + " more"), (2, text("d")), (2, "x"), (3, text("e")), (None, text("e")), (4, text("f")), (4, text("f"))]
    docs = spark.createDataFrame([(i, t, "s", 5) for i, t in rows], "doc_id long, text string, source string, host int")
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and good.count() == len(rows) - 2
    kept = sorted((r.doc_id or 0, r.text) for r in neardup.distinct_documents(good).collect())
    assert kept == [(0, text("a")), (0, text("b")), (1, text("c")), (2, text("d")), (3, text("e")), (4, text("f"))]


def test_repeats_equal_a_scan_in_order(spark):
    texts, seen, expected = corpus(2), set(), {}
    for i, t in enumerate(texts):
        w = words(t)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    cut = repeats.without_repeats(made(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in cut} == expected
    assert all(r.text == texts[r.doc_id] and r.host == "clash" for r in cut if not r.n_removed)


def test_repeats_across_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 5000)
    texts = corpus(3)
    many = {(r.doc_id, r.n_removed) for r in repeats.without_repeats(made(spark, texts)).collect()}
    monkeypatch.setattr(repeats, "GROUP_BYTES", 1 << 30)
    assert many == {(r.doc_id, r.n_removed) for r in repeats.without_repeats(made(spark, texts)).collect()}


def test_quality_measures(spark):
    texts = corpus(4) + ["#a *b $c | d"] * 3
    rows = {r.doc_id: r for r in quality.judged(quality.measured(made(spark, texts), "text", ["doc_id", "source"]), "source").collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        w, r = words(t), rows[i]
        count = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if count[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[m] for m in quality.MEASURES) == expected
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (r.kept and r.base_failed)


def test_failing_host_gets_strict_rules_and_a_small_one_the_benefit_of_the_doubt(spark):
    good, symbols = " ".join(f"word{i}" for i in range(50)), " ".join(f"word{i}###" for i in range(50))
    some = " ".join(f"word{i}###" if i % 5 == 0 else f"word{i}" for i in range(50))
    rows = [(i, symbols if i % 10 else good, "bad.example") for i in range(200)] + [(1000 + i, good, f"h{i % 20}") for i in range(400)]
    rows += [(2000, some, "h1"), (2001, symbols, "h2"), (2002, some, "bad.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.good_documents(docs).collect()}
    assert kept == {i for i, t, _ in rows if t == good} | {2000}


def test_extreme_documents_fail_on_ordinary_hosts(spark):
    good, lines = " ".join(f"word{i}" for i in range(50)), "\n".join(["one more line"] * 2 + [f"a line {i}" for i in range(20)])
    junk = [" ".join(f"word{i}$$$" for i in range(50)), " ".join(f"word{i}&" for i in range(50)), " ".join("x" * 30 + str(i) for i in range(50)), "\n".join(f"{i}" if i % 3 == 0 else "again" for i in range(60))]
    rows = [(i, junk[i // 10 % 4] if i % 10 == 0 else lines if i % 10 == 1 else good, f"h{i // 10 % 7}") for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {i for i, t, _ in rows if t in (good, lines)}


@pytest.mark.parametrize(
    "text,labels,base",
    [
        ("Licensed under the GNU Lesser General Public License v2.1 or later", "gpl,lgpl", "gpl"),
        ("the MIT-License; MIT license", "mit", "mit"),
        ("SPDX-License-Identifier: Apache-2.0", "apache", ""),
        ("permitted license apache", "", ""),
        (None, "", ""),
        ("", "", ""),
    ],
)
def test_license_labels(spark, text, labels, base):
    row = licenses.scanned(spark.createDataFrame([(1, text)], "doc_id long, text string"), "text", ["doc_id"]).first()
    assert (row.labels, row.base_labels) == (labels, base) and 0 <= row.score <= 1


def test_earlier_license_rules_suppress_what_they_cover(spark):
    row = licenses.scanned(spark.createDataFrame([("a gnu affero general public license b",)], "text string"), "text", []).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.labels) == (7, 1, 3, 3, "agpl,gpl")
    assert len(licenses.rules()) > 200


def test_common_short_names_have_labels(spark):
    names = {"BSD 3-Clause License": "bsd-3-clause", "Apache 2.0": "apache", "Apache-2.0 license": "apache", "GPLv3": "gpl", "the GPL license": "gpl", "LGPL-2.1": "lgpl", "MPL 2.0": "mpl", "CC BY-SA 4.0": "cc-by-sa"}
    rows = spark.createDataFrame([(f"under {n} here",) for n in names], "text string")
    assert [r.labels for r in licenses.scanned(rows, "text", ["text"]).collect()] == list(names.values())


def test_license_name_before_very_many_numbers(spark):
    text = "licensed under the MIT license " + "7 " * 100_000 + "spdx license identifier mit " + "1 " * 9_000
    row = licenses.scanned(spark.createDataFrame([(text,)], "text string"), "text", []).first()
    assert (row.n_words, row.labels, row.first_word) == (109_009, "mit", 3) and row.score < 0.001


def test_only_contained_detections_are_suppressed(spark):
    text = "gnu lesser general public license all rights reserved mit license all rights reserved " * 3000
    row = licenses.scanned(spark.createDataFrame([(text,)], "text string"), "text", []).first()
    assert [(d.start, d.end, d.label) for d in row.detections[:4]] == [(0, 5, "lgpl"), (5, 8, "all-rights-reserved"), (8, 10, "mit"), (10, 13, "all-rights-reserved")]
    assert len(row.detections) == 12_000 and row.score == 1.0
    overlap = [(0, -5, 3, "a"), (0, -5, 1, "b"), (1, -4, 0, "c"), (3, -8, 2, "d"), (4, -8, 0, "e"), (8, -9, 0, "f")]
    found = spark.createDataFrame([(overlap,)], f"x {licenses.FOUND}").select(licenses.resolved(licenses.F.col("x")).alias("x")).first().x
    assert [tuple(d) for d in found] == [(0, 5, "b", 5), (3, 8, "d", 3), (8, 9, "f", 1)]


def test_base_columns_of_licenses_equal_a_plain_scan(spark):
    rng = random.Random(6)
    parts = ["MIT", "License", "license", "apache", "Apache License", "general", "public", "GNU general public license", "x", "é", "-", ",", "\n", "mit license", "7"]
    texts = [None, "", *(" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300))]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for row in licenses.scanned(made(spark, texts), "text", ["doc_id"]).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        at = sorted((i, label) for phrase, label in phrases.items() for i in range(len(w)) if tuple(w[i : i + len(phrase)]) == phrase)
        expected = (len(w), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_license_places_behind_unusual_line_ends(spark):
    row = licenses.scanned(spark.createDataFrame([("x \u2028 MIT License z \u0085 mit license",)], "text string"), "text", []).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (8, 2, 2, 6)


def test_empty_tables(spark):
    empty = made(spark, [])
    assert neardup.near_duplicates(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert quality.good_documents(empty).count() == 0
    assert licenses.scanned(empty, "text", ["doc_id"]).count() == 0


def test_checksum_of_what_stays(spark):
    texts = corpus(5)[:3]
    kept = repeats.without_repeats(made(spark, texts)).orderBy("doc_id").collect()
    assert hashlib.sha256(" ".join(words(kept[0].text)).encode()).hexdigest() == hashlib.sha256(" ".join(words(texts[0])).encode()).hexdigest()
