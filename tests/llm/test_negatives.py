"""Hard negatives against a full comparison. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmlens.llm import negatives


def expected(rows, is_anchor):
    """rows: {id: (label, vector of integers)}"""
    out = []
    for a in sorted(filter(is_anchor, rows)):
        label, query = rows[a]
        scored = sorted((-int(query @ v), i, other) for i, (other, v) in rows.items() if i != a)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fit[:3], 1)]
    return out


def whole(v):
    return np.floor(256 * np.array((v + [0.0] * 20)[:20])).astype(np.int64)


@pytest.mark.parametrize("rows_in_block", [8192, 40])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(negatives, "ROWS", rows_in_block)
    monkeypatch.setattr(negatives, "ANCHORS", 3 if rows_in_block < 100 else 4096)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (6, 20))
    rows = [(i, int(i % 5 if i % 3 else 0), [float(x) for x in centres[i % 6] + rng.normal(0, 0.1, 20)]) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(60)]  # many equal vectors
    odd = [(500, None, [0.5]), (501, 1, None), (502, 1, [0.1, None]), (503, 1, [float("nan")]), (550, 2, []), (551, 2, [0.5] * 3), (600, 9, [0.5]), (None, 1, [0.5])]
    df = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, label int, v array<double>")
    vectors = negatives.labelled(df, F.col("vec_id"), F.col("label"), "v")
    fit = {i: (label, whole(v)) for i, label, v in rows + odd if None not in (i, label, v) and None not in v and np.isfinite(v).all()}
    found = negatives.hard_negatives(vectors, F.col("id") % 50 == 0).orderBy("anchor_id", F.desc("positive_score"), "positive_id", "rank")
    assert [tuple(r) for r in found.collect()] == expected(fit, lambda i: i % 50 == 0)


def test_bounds_hold_at_every_level():
    rng = np.random.default_rng(1)
    rows = rng.integers(-300, 300, (50, 64)).astype(float)
    parts = rows.reshape(50, 16, 4)
    means = parts.mean(2)
    reach = []
    for mean, deviation in negatives.levels(means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(2)), 4):
        assert (np.abs(rows @ rows.T - mean @ mean.T) <= deviation @ deviation.T + 1e-6).all()
        reach.append((deviation @ deviation.T).mean())
    assert reach == sorted(reach, reverse=True)


def test_empty_and_anchorless_tables(spark):
    vectors = spark.createDataFrame([(1, 1, [5]), (2, 1, [5])], "id long, label long, values array<long>")
    for df in (vectors, vectors.limit(0)):
        assert negatives.hard_negatives(df, F.col("id") == 50).count() == 0


def test_every_fiftieth_embedding_is_an_anchor(spark, data_root):
    folder = f"{data_root}/sf0.001"
    fit = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all():
            fit[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding, np.float64)).astype(np.int64))
    assert sorted(map(tuple, negatives.embedding_negatives(spark, folder).collect())) == sorted(expected(fit, lambda i: i % 50 == 0))
