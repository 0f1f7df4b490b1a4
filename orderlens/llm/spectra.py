"""Eigendecomposition of a scatter matrix, kept up to date by rank-one updates.

Adding a row to a scatter matrix whose eigenvalues and eigenvectors are known changes
them in a known way: the new eigenvalues are the roots of the secular equation
``1 + sum(z**2 / (values - root)) = 0``, where z is the row in the old eigenvectors,
and one root lies between any two old eigenvalues. Directions that the row does not
touch, and all but one of those with equal eigenvalues, stay as they are (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HALVINGS = 110


def _deflated(values: np.ndarray, basis: np.ndarray, z: np.ndarray, least: float) -> np.ndarray:
    """Which directions take part; turns those with equal eigenvalues so that one holds all of z."""
    starts = np.flatnonzero(np.append(True, np.diff(values) > least))
    for begin, end in zip(starts, [*starts[1:], len(values)]):
        if end - begin > 1 and (norm := np.linalg.norm(z[begin:end])) > 0:
            mirror = z[begin:end].copy()
            mirror[0] += np.copysign(norm, mirror[0])
            mirror /= np.linalg.norm(mirror)
            basis[:, begin:end] -= 2 * np.outer(basis[:, begin:end] @ mirror, mirror)
            z[begin:end] -= 2 * mirror * (mirror @ z[begin:end])
            z[begin + 1:end] = 0
    return np.abs(z) * np.linalg.norm(z) > least


def _roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of the secular equation, and each old value minus each root.

    A root is found as its distance from the nearer old value, which keeps the
    differences exact where they are small.
    """
    ends = np.append(values[1:], values[-1] + squares.sum())
    half = (ends - values) / 2
    left = 1 + (squares[:, None] / (values[:, None] - (values + half))).sum(axis=0) >= 0
    left[-1] = True
    apart = values[:, None] - np.where(left, values, ends)
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    high[-1] = 2 * half[-1]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (squares[:, None] / (apart - middle)).sum(axis=0) >= 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    shift = np.where(left, high, low)  # the end that never is an old value
    return np.where(left, values, ends) + shift, apart - shift


def rank_one_update(values: np.ndarray, basis: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after ``outer(row, row)`` is added."""
    basis, z = basis.copy(), basis.T @ row
    least = 8 * np.finfo(float).eps * max(values[-1], z @ z)
    active = _deflated(values, basis, z, least)
    if not active.any():
        return values, basis
    old, part = values[active], z[active]
    new, apart = _roots(old, part * part)
    # The row for which the roots found are exact: with it the vectors are orthogonal.
    gaps = old[None, :] - old[:, None]
    np.fill_diagonal(gaps, 1)
    exact = np.sqrt(np.prod(-apart / gaps, axis=1))
    vectors = np.copysign(exact, part)[:, None] / apart
    basis[:, active] = basis[:, active] @ (vectors / np.linalg.norm(vectors, axis=0))
    values = values.copy()
    values[active] = new
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, exact sums and scatter about the mean of some whole-number vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _add(self, count: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``count`` vectors whose scatter about their own mean is that of ``rows``."""
        if self.count and count:
            weight = np.sqrt(self.count * count / (self.count + count))
            rows = np.vstack([rows, weight * (sums / count - self.sums / self.count)])
        for row in rows:
            self.values, self.basis = rank_one_update(self.values, self.basis, row)
        self.count, self.sums = self.count + count, self.sums + sums

    def add_vectors(self, vectors: np.ndarray) -> None:
        """Take in vectors, one a row.

        More rows than columns are first turned into as many rows as columns with
        the same scatter, so that the number of updates doesn't follow that of vectors.
        """
        sums = vectors.sum(axis=0)
        rows = vectors - sums / len(vectors)
        self._add(len(vectors), sums, np.linalg.qr(rows, "r") if len(rows) > len(sums) else rows)

    def add_spectrum(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, one eigenvector after the other."""
        self._add(other.count, other.sums, (other.basis * np.sqrt(np.maximum(other.values, 0))).T)
