"""Whitening of embeddings: projections on principal components with variance 1.

Each task keeps the eigendecomposition of the vectors it has read (see ``spectra``).
The tasks' results are joined in groups until one is left. Its eigenvectors are then
refined against the data: a second pass sums the covariance in their terms, which is
small off the diagonal, and solves it once more (Rayleigh-Ritz).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.spectra import Spectrum
from orderlens.llm.tables import written

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
JOINED = 16  # spectra joined by one task

SPECTRUM = "part bigint, count bigint, sums array<bigint>, values array<double>, basis array<double>"


def quantised(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """floor(scale * x) + offset for each component; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("long")))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _row(part: int, spectrum: Spectrum) -> dict:
    return {"part": [part], "count": [spectrum.count], "sums": [spectrum.sums.tolist()],
            "values": [spectrum.values.tolist()], "basis": [spectrum.basis.ravel().tolist()]}


def _read(row: dict) -> Spectrum:
    size = len(row["sums"])
    return Spectrum(row["count"], np.array(row["sums"], np.int64), np.array(row["values"]),
                    np.array(row["basis"]).reshape(size, size))


def _spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of the column ``x`` over all rows; None without rows."""
    schema = pa.schema([("part", pa.int64()), ("count", pa.int64()), ("sums", pa.list_(pa.int64())),
                        ("values", pa.list_(pa.float64())), ("basis", pa.list_(pa.float64()))])

    def gather(batches):
        spectrum = None
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(0))
                spectrum = spectrum or Spectrum.empty(vectors.shape[1])
                spectrum.add_vectors(vectors)
        if spectrum:
            yield pa.RecordBatch.from_pydict(_row(TaskContext.get().partitionId(), spectrum), schema)

    def join(table: pa.Table) -> pa.Table:
        first, *others = table.sort_by("part").to_pylist()
        spectrum = _read(first)
        for other in others:
            spectrum.add_spectrum(_read(other))
        return pa.table(_row(first["part"] // JOINED, spectrum), schema)

    spectra = written(rows.select("x").mapInArrow(gather, SPECTRUM), "spectra")
    while spectra.count() > 1:
        groups = spectra.groupBy(F.floor(F.col("part") / JOINED))
        spectra = written(groups.applyInArrow(join, SPECTRUM), "spectra")
    found = spectra.first()
    return found and _read(found.asDict())


def projected_covariance(rows: DataFrame, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """Covariance of ``(x - mean) @ basis`` over all rows, divided by ``count``."""
    size = basis.shape[1]

    def gather(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                projected = (_matrix(batch.column(0)) - mean) @ basis
                total += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]},
                                         pa.schema([("total", pa.list_(pa.float64()))]))

    sums = (rows.select("x").mapInArrow(gather, "total array<double>").select(F.posexplode("total"))
            .groupBy("pos").agg(F.sum("col").alias("total")).collect())
    result = np.zeros(size * size)
    for row in sums:
        result[row.pos] = row.total
    return result.reshape(size, size) / count


@dataclass
class Whitening:
    """Principal components of whole-number vectors, largest variance first."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # one a column
    variances: np.ndarray
    explained: np.ndarray  # share of all variance
    identity_error: float  # how far the covariance of the result is from the identity, at most

    def project(self, x: Column) -> Column:
        """The whitened vector."""
        mean, scaled = self.sums / self.count, self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            result = (_matrix(vectors) - mean) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
            ends = np.arange(len(vectors) + 1, dtype=np.int32) * scaled.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(result.ravel()))

        return whiten(x)

    def deviation(self, x: Column) -> Column:
        """Squared distance from the mean times ``count`` squared, an exact whole number."""
        sums = F.array(*(F.lit(int(total)) for total in self.sums))
        apart = F.zip_with(x, sums, lambda one, total: (one * self.count - total).cast("decimal(19,0)"))
        return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                           lambda total, one: (total + one * one).cast("decimal(38,0)"))


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of the array column ``x`` from all rows; None without rows.

    There are fewer than ``components`` where the vectors have fewer dimensions or
    don't vary in more directions.
    """
    spectrum = _spectrum(rows)
    if spectrum is None:
        return None
    mean = spectrum.sums / spectrum.count
    inner = projected_covariance(rows, mean, spectrum.basis, spectrum.count)
    variances, turn = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > len(mean) * np.finfo(float).eps * max(variances.max(), 1)]
    found, basis = variances[order], spectrum.basis @ turn[:, order]
    error = 0.0
    if len(order):
        covariance = projected_covariance(rows, mean, basis / np.sqrt(found), spectrum.count)
        error = float(np.abs(covariance - np.eye(len(order))).max())
    return Whitening(spectrum.count, spectrum.sums, basis, found, found / np.trace(inner), error)


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding"
           ) -> DataFrame:
    """One row per vector and component: ``component`` from 1, ``whitened`` and measures of the fit.

    The measures are ``n`` vectors, the vector's exact ``deviation`` from the mean, the
    share of variance ``explained`` by the component, and ``identity_error``.

    Components are brought to whole numbers first. Vectors that are null or empty or hold
    null or non-finite components are left out, and so are those of another length than
    most (of lengths equally frequent, the longest stays). Directions in which the vectors
    don't vary give no rows. Repeated rows count as often as they occur; other columns are
    left out.
    """
    rows = vectors.select(F.col(key), quantised(F.col(vector)).alias("x")).filter("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    rows = rows.filter(F.size("x") == F.lit(usual))
    model = fit(rows, components)
    if model is None or not len(model.variances):
        model = Whitening(1, np.zeros(1, np.int64), np.ones((1, 1)), np.ones(1), np.ones(1), 0.0)
        rows = rows.limit(0)
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    return (rows.select(key, model.deviation(F.col("x")).alias("deviation"),
                        F.posexplode(model.project(F.col("x"))).alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
