"""Exact inner products of integer vectors, computed several per multiplication using Kronecker substitution.

The same component of several candidates is packed into separate bit fields of one 64-bit word, with a bias
that makes every value non-negative. Multiplying the word by an anchor's component multiplies all fields at
once, and summing over the components leaves each candidate's inner product in its own field.

Intermediate sums may overflow into the next field, which is safe because arithmetic modulo 2**64 is exact. A
field only has to hold the final result, which is bounded by the product of the norms (Cauchy-Schwarz).
"""

from __future__ import annotations

import math

import numpy as np

_WORD_BITS = 64
# Largest vector norm for which inner products fit in a signed 64-bit integer, with a margin for rounding.
MAX_NORM = 3_037_000_000


def max_norm_bound(vectors: np.ndarray) -> int:
    """Return an integer upper bound on the Euclidean norm of every row."""
    return (
        math.ceil(np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0)) + 1
    )


class PackedVectors:
    """Candidate vectors (the rows of ``vectors``), bit-packed for anchors with norm at most ``max_anchor_norm``."""

    def __init__(self, vectors: np.ndarray, max_anchor_norm: int):
        self._count = len(vectors)
        self._bound = max_anchor_norm * max_norm_bound(vectors)
        self._width = (2 * self._bound).bit_length()
        self.fields = _WORD_BITS // self._width
        if not self.fields:
            raise OverflowError("these inner products may not fit 64 bits")
        self._bias = -int(vectors.min(initial=0))
        n_words = math.ceil(len(vectors) / self.fields)
        self._words = np.zeros((n_words, vectors.shape[1]), np.uint64)
        padded = np.pad(vectors, [(0, n_words * self.fields - len(vectors)), (0, 0)])
        for field, chunk in enumerate(
            np.split((padded + self._bias).view(np.uint64), self.fields)
        ):
            self._words += chunk << field * self._width

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per anchor and one column per candidate."""
        sums = np.einsum("ad,wd->aw", anchors.view(np.uint64), self._words)
        # Remove the bias and add the bound in all fields at once, so that every result is non-negative.
        field_ones = np.uint64(
            sum(1 << field * self._width for field in range(self.fields))
        )
        sums += (self._bound - self._bias * anchors.sum(axis=1, keepdims=True)).view(
            np.uint64
        ) * field_ones
        unpacked = (
            sums[:, None]
            >> self._width * np.arange(self.fields, dtype=np.uint64)[:, None]
        )
        unpacked &= np.uint64((1 << self._width) - 1)
        unpacked -= np.uint64(self._bound)
        return unpacked.view(np.int64).reshape(len(anchors), -1)[:, : self._count]
