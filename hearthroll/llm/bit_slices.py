"""Exact integer sums of products, computed on executors with bit-sliced arithmetic."""

import numpy as np

WORD_BITS = 64


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack a non-negative matrix into bit planes: ``planes[b, d]`` holds bit b of column d, 64 rows per word."""
    columns = np.pad(values.T, ((0, 0), (0, -len(values) % WORD_BITS)))
    planes = (
        (columns >> bit & 1).astype(np.uint8, order="C")
        for bit in range(max(int(values.max()).bit_length(), 1))
    )
    return np.array([np.packbits(plane, axis=1).view(np.uint64) for plane in planes])


def cross_products(values: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix ``values.T @ values`` of a non-negative matrix, as Python integers.

    A bitwise AND and a popcount give the number of rows with bit a set in one column and bit b set in another. Each
    such row contributes ``2 ** (a + b)`` to the dot product of the two columns.
    """
    planes = bit_planes(values)
    n_bits, n_columns = planes.shape[:2]
    dtype = np.int64 if len(values) << 2 * n_bits < 2**63 else object
    weights = np.array([1 << bit for bit in range(n_bits)], dtype)
    products = np.zeros((n_columns, n_columns), dtype)
    for column in range(n_columns):
        for weight, plane in zip(weights, planes[:, column]):
            popcounts = np.bitwise_count(plane & planes[:, column:]).sum(
                axis=2, dtype=np.int64
            )
            products[column, column:] += weight * (weights @ popcounts.astype(dtype))
    return (products + np.triu(products, 1).T).astype(object)


def moments(values: np.ndarray, origin: int) -> np.ndarray:
    """Compute the exact Gram matrix of ``values - origin`` with a column of ones prepended.

    The first row holds the row count and the column sums. Each column is shifted by its minimum before bit slicing,
    which reduces the number of planes and avoids negative values. The shift is then undone using Python integers.
    """
    column_mins = values.min(axis=0)
    shifted_products = cross_products(
        np.column_stack([np.ones(len(values), np.int64), values - column_mins])
    )
    shift = np.array(
        [0, *(column_min - origin for column_min in column_mins.tolist())], object
    )
    cross_terms = np.outer(shifted_products[0], shift)
    return (
        shifted_products
        + cross_terms
        + cross_terms.T
        + len(values) * np.outer(shift, shift)
    )
