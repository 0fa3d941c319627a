"""Exact cosine similarity matching between two vector tiles, prefiltered by int8 dot products.

A unit vector ``x`` is quantised as ``scale * code``, with a residual of known norm ``error``. By
Cauchy-Schwarz, the cosine differs from the dot product of the two approximations by at most
``error_x + error_y + error_x * error_y``. Only pairs that this bound cannot prune are recomputed
in double precision, so there are no false negatives or false positives.
"""

from dataclasses import dataclass

import numpy as np

_MAX_CODE = 127
# Covers rounding error in the single-precision operations around the exact integer products.
_ROUNDING_TOLERANCE = 1e-5
_RECOMPUTED_VALUES_PER_STEP = 2**20


@dataclass(frozen=True)
class Tile:
    """Non-zero vectors of the same dimension, with their int8 codes and error bounds."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, vectors: np.ndarray) -> "Tile":
        """Quantise to int8, scaling each vector so its largest component uses the full range."""
        vectors = rescale_vectors(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(vectors, norms, codes, scales, errors)

    def candidates(
        self, other: "Tile", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs whose cosine similarity may reach the threshold."""
        # BLAS has no integer matmul, but floats are exact as long as the sums fit the mantissa.
        dtype = np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        products *= other.scales.astype(dtype)

        def compute_cutoff(row: np.ndarray, other_error: np.ndarray) -> np.ndarray:
            bound = self.errors[row] + other_error + self.errors[row] * other_error
            return (
                (threshold - bound - _ROUNDING_TOLERANCE) / self.scales[row]
            ).astype(dtype)

        # The tile's maximum error prunes nearly all rows in one pass; the rest use per-pair bounds.
        min_cutoffs = compute_cutoff(np.arange(len(products)), other.errors.max())
        candidate_rows = np.flatnonzero(products.max(axis=1) >= min_cutoffs)
        row, column = np.nonzero(
            products[candidate_rows] >= min_cutoffs[candidate_rows, None]
        )
        row = candidate_rows[row]
        is_candidate = products[row, column] >= compute_cutoff(
            row, other.errors[column]
        )
        return row[is_candidate], column[is_candidate]

    def cosines(self, other: "Tile", row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of the given pairs in double precision."""
        dots = np.empty(len(row))
        chunk_size = max(_RECOMPUTED_VALUES_PER_STEP // self.vectors.shape[1], 1)
        for start in range(0, len(row), chunk_size):
            chunk = slice(start, start + chunk_size)
            dots[chunk] = np.einsum(
                "ij,ij->i", self.vectors[row[chunk]], other.vectors[column[chunk]]
            )
        return dots / (self.norms[row] * other.norms[column])


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact, so squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
