"""Word shingle sets, with each shingle represented as a 64-bit hash."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paygrain.llm import arrays

_BATCH_BYTES = 2**18


def shingle_sets(rows: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each row's `text` as a flat array, with per-row offsets.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_size` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    batches = arrays.split_batches(
        rows.select(["text"]).to_batches(), "text", _BATCH_BYTES
    )
    shingles, sizes = map(
        np.concatenate,
        zip(*(_sets_and_sizes(batch["text"], shingle_size) for batch in batches)),
    )
    return shingles, arrays.lengths_to_offsets(sizes)


def _sets_and_sizes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = arrays.unpack(pc.ascii_lower(texts))
    starts, ends = arrays.find_true_runs(~arrays.is_ascii_space(data), text_offsets)
    word_counts = np.diff(np.searchsorted(starts, text_offsets))

    # Zero-pad each text's word hashes so that a short text still produces one full shingle.
    padded_offsets = arrays.lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_spans(data, starts, ends)
    )
    hashes = padded_hashes.copy()
    for shift in range(1, shingle_size):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes[:-shift] += padded_hashes[shift:]
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = arrays.mix64(hashes[arrays.concat_ranges(padded_offsets[:-1], counts)])
    offsets = arrays.lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.segment_sums(is_first, offsets)
