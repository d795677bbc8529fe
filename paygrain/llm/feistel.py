"""A keyed pseudo-random permutation of 0 to n - 1 that requires no lookup table or sort.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (CT-RSA 2002): a Feistel network permutes values of
the smallest even bit width that covers n elements, and out-of-range results are permuted again until they are in range
(cycle walking).
"""

import numpy as np

from paygrain.llm import arrays

ROUNDS = 6


def permute(values: np.ndarray, domain_size: int, key: int) -> np.ndarray:
    """Map `values` through the permutation defined by `key`. All values must be less than `domain_size`."""
    half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
    half_mask = np.uint64(2**half_bits - 1)
    round_keys = arrays.mix64(
        arrays.mix64(np.array([key % 2**64], np.uint64))
        + np.arange(ROUNDS, dtype=np.uint64)
    )
    permuted = values.astype(np.uint64)
    pending_indices = np.arange(len(values))
    while len(pending_indices):
        left = permuted[pending_indices] >> half_bits
        right = permuted[pending_indices] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (arrays.mix64(right ^ round_key) & half_mask)
        permuted[pending_indices] = (left << half_bits) | right
        pending_indices = pending_indices[permuted[pending_indices] >= domain_size]
    return permuted.astype(np.int64)
