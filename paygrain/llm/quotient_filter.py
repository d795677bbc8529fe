"""A counting quotient filter with bulk construction and lossless merging.

Based on Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (SIGMOD 2017). The high bits of a
fingerprint, its quotient, index a home slot, and only the remainder is stored. Remainders with the same quotient form
a sorted run that starts at the home slot or the first free slot after it. A count above one uses an extra slot.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from paygrain.llm import arrays

_HEADER = struct.Struct("<BBI")


@dataclass(frozen=True)
class QuotientFilter:
    """A slot array with three metadata bits per slot: is a run's home slot, ends a run, and stores a count."""

    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build a filter from one or more ascending fingerprints of width `bits`, summing the counts of duplicates."""
        group_offsets = arrays.run_offsets(arrays.run_start_mask(fingerprints))
        fingerprints = fingerprints[group_offsets[:-1]]
        counts = arrays.segment_sums(counts, group_offsets)
        widths = np.where(counts > 1, 2, 1)
        quotient_bits = min(bits, int(widths.sum()).bit_length())
        remainder_bits = bits - quotient_bits
        home_slots = (fingerprints >> remainder_bits).astype(np.int64)

        packed_offsets = arrays.lengths_to_offsets(widths)[:-1]
        first_slots = packed_offsets + np.maximum.accumulate(
            home_slots - packed_offsets
        )
        last_slots = first_slots + widths - 1
        size = max(2**quotient_bits, last_slots[-1] + 1)
        slots, (occupied, ends_run, is_counter) = np.zeros(size, "<u8"), np.zeros(
            (3, size), bool
        )
        slots[last_slots] = counts
        slots[first_slots] = fingerprints & np.uint64(2**remainder_bits - 1)
        occupied[home_slots] = True
        ends_run[
            last_slots[arrays.run_offsets(arrays.run_start_mask(home_slots))[1:] - 1]
        ] = True
        is_counter[last_slots[counts > 1]] = True
        return cls(remainder_bits, slots, occupied, ends_run, is_counter)

    @classmethod
    def merged(cls, filters: Sequence[Self], bits: int) -> Self:
        """Merge filters of any size into one. The stable sort only has to merge their already sorted entries."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        return cls.of(fingerprints[order], counts[order], bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending fingerprints and their counts. The n-th run belongs to the n-th occupied home slot."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(home_slots, np.append(0, ends[:-1]))
        indices = arrays.concat_ranges(starts, ends - starts)
        quotients = np.repeat(home_slots, ends - starts).astype(np.uint64)
        is_remainder = ~self.is_counter[indices]
        counts = np.where(self.is_counter, self.slots, 1).astype(np.int64)
        fingerprints = (quotients << self.remainder_bits) | self.slots[indices]
        return (
            fingerprints[is_remainder],
            np.append(counts, 1)[indices[is_remainder] + 1],
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header, bit-packed flags, and slots at the smallest byte width that fits their values."""
        width = (int(self.slots.max()).bit_length() + 7) // 8
        flags = np.packbits([self.occupied, self.ends_run, self.is_counter])
        slots = self.slots.view(np.uint8).reshape(-1, 8)[:, :width]
        return (
            _HEADER.pack(self.remainder_bits, width, len(self.slots))
            + flags.tobytes()
            + slots.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by `to_bytes`."""
        remainder_bits, width, size = _HEADER.unpack_from(data)
        flags, values = np.split(
            np.frombuffer(data, np.uint8, offset=_HEADER.size), [(3 * size + 7) // 8]
        )
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :width] = values.reshape(size, width)
        flags = np.unpackbits(flags, count=3 * size).view(bool).reshape(3, size)
        return cls(remainder_bits, slots.view("<u8").ravel(), *flags)
