"""The whole corpus pipeline over a small table. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from crmlens.llm import packing
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def prose(seed, n):
    pick = random.Random(seed)
    return [f"{pick.choice('bcdfghklmnprst')}{pick.choice('aeiou')}{pick.randrange(4000)}" for _ in range(n)]


def test_every_stage_takes_effect_and_keeps_clean_documents(spark):
    shared = prose("shared", 60)
    texts = {i: prose(i, 80 + i) for i in range(12)}
    texts[20] = texts[3][:-2] + ["other", "end"]  # a near copy
    texts[21] = prose(21, 50) + shared
    texts[22] = shared + prose(22, 50)
    texts[23] = ["spam"] * 200
    texts[24] = ["short"]
    rows = [(i, " ".join(t), "en", f"host{i % 3}", 0, "kept") for i, t in texts.items()] + [(25, None, None, None, None, None), (26, "", "en", None, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = set(range(12)) | {21, 22}
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""), name.replace(" ", "-"))
        after[name] = docs
    good, distinct, cut, mixed, packed = after.values()
    assert {r.doc_id for r in good.collect()} == clean | {20}
    assert {r.doc_id for r in distinct.collect()} == clean
    found = {r.doc_id: r.text.split() for r in cut.collect()}
    assert found == {i: texts[i] for i in clean} | {22: texts[22][60:]}
    assert all(df.columns == good.columns for df in (distinct, cut, mixed)) and set(r.n_words for r in cut.collect()) == {"kept"}
    assert {r.doc_id for r in mixed.collect()} <= clean and mixed.count() > 0
    assert packed.count() > 0
