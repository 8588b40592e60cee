"""Compute several exact inner products per multiplication using Kronecker substitution.

The same component of several vectors is biased to be non-negative and packed into separate bit fields of
one 64-bit word. Multiplying that word by an anchor's component multiplies all its fields, and summing over
the components leaves an inner product in each field. Intermediate carries between fields are harmless:
the arithmetic is exact modulo 2 ** 64, and every field's final value is guaranteed to fit.
"""

import math

import numpy as np

WORD_BITS = 64


def max_norm_bound(vectors: np.ndarray) -> float:
    """Return an upper bound on the L2 norm of every row."""
    return math.sqrt(np.square(vectors, dtype=float).sum(axis=1).max(initial=0)) * (
        1 + 1e-9
    )


class PackedVectors:
    """The rows of an ``int64`` matrix, packed ``fields`` per word, for anchors with norm up to ``max_anchor_norm``.

    Fields are as narrow as the Cauchy-Schwarz inequality allows: three fit for unit vectors scaled by 256.
    """

    def __init__(self, vectors: np.ndarray, max_anchor_norm: float):
        self._count, dimensions = vectors.shape
        self._bound = math.ceil(
            max(max_norm_bound(vectors), 1) * max(max_anchor_norm, 1)
        )
        field_bits = (2 * self._bound).bit_length()
        if field_bits > WORD_BITS:
            raise OverflowError(
                f"inner products of up to {self._bound:.1e} do not fit {WORD_BITS} bits"
            )
        self.fields = WORD_BITS // field_bits
        self._mask = np.uint64((1 << field_bits) - 1)
        self._shifts = np.arange(self.fields, dtype=np.uint64) * np.uint64(field_bits)
        self._bias = -vectors.min(axis=0, initial=0)
        biased = np.pad(
            vectors + self._bias, ((0, -self._count % self.fields), (0, 0))
        ).view(np.uint64)
        by_field = biased.reshape(self.fields, len(biased) // self.fields, dimensions)
        self._words = np.bitwise_or.reduce(by_field << self._shifts[:, None, None])

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products as a matrix with one row per anchor and one column per vector."""
        sums = anchors.view(np.uint64) @ self._words.T
        # Each field now holds its inner product plus the anchor's inner product with the bias. Replacing
        # the bias term with the bound shifts every field into the range [0, 2 * bound].
        packed_ones = np.bitwise_or.reduce(np.uint64(1) << self._shifts)
        sums += ((self._bound - anchors @ self._bias).view(np.uint64) * packed_ones)[
            :, None
        ]
        fields = (sums[:, None, :] >> self._shifts[:, None]) & self._mask
        return (
            fields.view(np.int64).reshape(len(anchors), -1)[:, : self._count]
            - self._bound
        )
