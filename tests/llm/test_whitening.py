"""Whitened embeddings against a plain eigendecomposition."""

import math

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import whitening
from orderlens.llm.spectra import Spectrum

VECTORS = "vec_id bigint, embedding array<float>, x string"


def test_updates_equal_a_plain_decomposition():
    draw = np.random.default_rng(1)
    for size, count in ((1, 5), (3, 2), (6, 40), (20, 300), (20, 20)):
        vectors = np.floor(draw.normal(size=(count, size)) * np.linspace(1, 900, size)).astype(np.int64) + 100_000
        vectors[:, size // 2] = vectors[:, 0]  # a direction without variance
        whole = Spectrum.empty(size)
        for part in np.array_split(vectors, 4):
            if len(part):
                other = Spectrum.empty(size)
                for few in np.array_split(part, min(2, len(part))):
                    other.add_vectors(few)
                whole.add_spectrum(other)
        apart = vectors - vectors.mean(axis=0)
        scatter = apart.T @ apart
        assert whole.count == count and (whole.sums == vectors.sum(axis=0)).all()
        assert np.allclose(whole.basis * whole.values @ whole.basis.T, scatter, atol=1e-12 * (scatter.max() + 1))
        assert np.allclose(whole.basis.T @ whole.basis, np.eye(size), atol=1e-12)


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "JOINED", 2)
    draw = np.random.default_rng(2)
    vectors = [(n, [float(x) for x in row]) for n, row in enumerate(draw.normal(size=(200, 6)) * range(1, 7))]
    vectors += [vectors[0], (900, None), (901, [math.nan] * 6), (902, [None] * 6), (903, []), (904, [1.0, 2.0])]
    df = spark.createDataFrame([(*row, "x") for row in vectors], VECTORS).repartition(7)
    rows = whitening.whiten(df, 4).orderBy("vec_id", "component").collect()
    assert len(rows) == 201 * 4 and {r.n for r in rows} == {201}
    whole = {n: [math.floor(1024 * float(np.float32(x))) + 100_000 for x in v] for n, v in vectors[:200]}
    every = np.array([*whole.values(), whole[0]])
    variances, basis = np.linalg.eigh(np.cov(every.T, bias=True))
    sums = every.sum(axis=0).tolist()
    for row in rows:
        at = 6 - row.component
        expected = (np.array(whole[row.vec_id]) - every.mean(axis=0)) @ basis[:, at] / math.sqrt(variances[at])
        assert math.isclose(abs(row.whitened), abs(expected), abs_tol=1e-9)
        assert math.isclose(row.explained, variances[at] / variances.sum(), rel_tol=1e-9)
        assert row.deviation == sum((201 * x - total) ** 2 for x, total in zip(whole[row.vec_id], sums))
        assert row.identity_error < 1e-9
    for component in range(1, 5):  # one sign for all rows
        own = [r for r in rows if r.component == component]
        assert abs(sum(r.whitened for r in own)) < 1e-6


def test_too_little_to_whiten(spark):
    def rows(*vectors):
        return whitening.whiten(spark.createDataFrame([(n, v, "") for n, v in enumerate(vectors)], VECTORS))
    assert rows().collect() == [] and rows([1.0, 2.0]).collect() == [] and rows(None, []).collect() == []
    line = rows([1.0, 1.0], [2.0, 2.0], [3.0, 3.0]).select("component", F.round("explained", 6)).distinct().collect()
    assert [tuple(r) for r in line] == [(1, 1.0)]
