"""Cache token ids to avoid tokenizing the same word repeatedly.

The supported tokenizers never merge a word with the whitespace, comma or period that follows it. Text can therefore be
split at those boundaries and encoded chunk by chunk. Most chunks repeat, so most of the work is a cache lookup. The
cache has a fixed size and compares each chunk's bytes, not just its hash.
"""

from collections.abc import Callable

import numpy as np

from paygrain.llm import arrays

# Bytes of text to pass to each `WordCache.encode` call.
BATCH_BYTES = 2**18
SLOT_BITS = 21
MAX_CACHED_IDS = 2**23

# A key is three 64-bit words: the chunk's bytes, zero padding, and the chunk length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF).view("<u8")

ChunkEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """Encodes whole texts, calling `encode_chunks` only for cache misses.

    `encode_chunks` returns the concatenated token ids of its input chunks and the token count of each chunk.
    """

    def __init__(self, encode_chunks: ChunkEncoder):
        self._encode_chunks = encode_chunks
        # Each slot stores a key, followed by the offset and count of the chunk's token ids in `_ids`.
        self._slots = np.zeros((2**SLOT_BITS, 4), "<u8")
        self._ids = np.zeros(MAX_CACHED_IDS, "<u4")
        self._used = 0

    def encode(
        self, texts: arrays.ArrowColumn, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. If given, `end_id` is appended to each text."""
        if self._used >= MAX_CACHED_IDS:
            self._slots[:], self._used = 0, 0
        data, text_offsets = arrays.unpack(texts)
        chunk_offsets = _chunk_bounds(data, text_offsets)
        keys = _keys(data, chunk_offsets)
        slot_indices = arrays.mix64(
            arrays.mix64(keys[:, 0] + keys[:, 2] * arrays.GOLDEN_RATIO_64) + keys[:, 1]
        ) >> (64 - SLOT_BITS)
        entries = self._slots.take(slot_indices.view(np.int64), axis=0)
        is_cacheable = keys[:, 2] != 0
        is_hit = (
            is_cacheable
            & (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )
        id_spans = entries.view("<u4")[:, -2:]
        if len(misses := np.flatnonzero(~is_hit)):
            entries[misses, :3] = keys[misses]
            id_spans[misses] = self._learn(
                arrays.pack(data, chunk_offsets).take(misses)
            )
            cacheable_misses = misses[is_cacheable[misses]]
            self._slots[slot_indices[cacheable_misses]] = entries[cacheable_misses]

        starts, counts = id_spans.T.astype(np.int64, order="C")
        ids = self._ids.take(arrays.concat_ranges(starts, counts))
        offsets = arrays.lengths_to_offsets(counts)[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _learn(self, chunks: arrays.ArrowColumn) -> np.ndarray:
        """Encode the distinct chunks, store their ids, and return the (offset, count) in `_ids` for each chunk."""
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids, counts = self._encode_chunks(
            [chunk.decode(errors="replace") for chunk in distinct_chunks]
        )
        offsets = self._used + arrays.lengths_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[self._used : offsets[-1]] = ids
        self._used = offsets[-1]
        return np.column_stack([offsets[:-1], counts])[dict_encoded.indices.to_numpy()]


def _keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the cache key for each chunk. Chunks that are too long to cache get an all-zero key."""
    lengths = np.diff(offsets)
    lengths[lengths >= _KEY_BYTES] = 0
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = (
        np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=1)[offsets[:-1]]
        .view("<u8")
        .reshape(-1, 3)
    )
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split between an ASCII letter and a comma or period, and between a visible character and ASCII whitespace.

    Only visible ASCII and two-byte characters from U+00C0 up are recognized. Others just result in longer chunks.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_comma_or_period = (after == ord(",")) | (after == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible & arrays.is_ascii_space(after)) | (
        is_letter & is_comma_or_period
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
