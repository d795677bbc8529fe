"""Exact substring deduplication with suffix arrays, for corpora too large to index on one machine.

A *window* is the `length` bytes at some position. Its *anchor* (minimizer) is the substring of two thirds that length
with the smallest hash, so equal windows have equal anchors. Anchors are few enough to count over the whole corpus,
and a window whose anchor occurs once cannot be a duplicate. The remaining text ranges, or *pieces*, are shuffled on a
partition key, `route`, that co-locates equal anchors. Each task then builds suffix arrays over its partition
(`suffix_sort`), in which equal windows are adjacent. Hashes only determine partitioning; duplicates are confirmed by
comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paygrain.llm import arrays
from paygrain.llm.blocks import Blocks, FingerprintCounts
from paygrain.llm.documents import restore_rows, select_id_and_text, pack_rows
from paygrain.llm.suffix_sort import SuffixArray

# Anchors up to this count are routed together with adjacent ones, so that a long passage is shuffled as one piece.
MAX_RARE_COUNT = 32
# Anchors in texts longer than this are routed individually, so that duplicates of such a text do not skew one task.
LONG_TEXT_BYTES = 2**17
# Anchors above this count are hot keys: their windows are spread across all tasks by window hash.
MAX_ANCHOR_COUNT = 16_384
SUFFIX_ARRAY_BYTES = 2**18
MAX_LENGTH = 2**15

_POSITION_MASK = np.uint64(2**16 - 1)
_WINDOWS_PER_STEP = 2**15
_OCCURRENCE_SORT_KEYS = ("doc_order", "tie", "start")
_PIECE_SCHEMA = "route bigint, doc_order bigint, tie bigint, start bigint, windows bigint, block bigint, row bigint, bytes binary"


def find_duplicate_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept) for every row: the maximal byte ranges to remove and the remaining bytes.

    A byte is removed if it is in a `length`-byte substring that also starts earlier, in the same document or one with
    a smaller id. Matches may overlap, never cross documents, and are evaluated against the original input.

    Null text is treated as empty. Null ids sort last. Rows with the same id are separate documents, ordered
    deterministically by their texts, so one of a set of duplicate rows is kept intact. Empty input returns no rows.
    """
    return _deduplicate_substrings(
        select_id_and_text(docs), length, whole_characters=False
    ).drop("has_text")


def remove_duplicate_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each row's text, and update `n_chars` if present.

    A partially covered character is removed entirely. Text may become empty, and null text stays null.
    """
    rows = _deduplicate_substrings(pack_rows(docs), length, whole_characters=True)
    rows = rows.withColumn(
        "text", F.when(F.col("has_text"), F.col("kept").cast("string"))
    )
    return restore_rows(rows, docs, n_chars=F.char_length("text").cast("bigint"))


def _deduplicate_substrings(
    rows: DataFrame, length: int, whole_characters: bool
) -> DataFrame:
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"the length of a repeat must be between 1 and {MAX_LENGTH}")
    blocks = Blocks.deal(rows)
    anchor_counts = blocks.count_fingerprints(partial(_find_anchors, length))
    spans = (
        blocks.map_with(
            anchor_counts,
            partial(_find_candidate_pieces, length, blocks.count, MAX_ANCHOR_COUNT),
            _PIECE_SCHEMA,
        )
        .repartition(blocks.tasks, "route")
        .sortWithinPartitions("route", *_OCCURRENCE_SORT_KEYS)
        .mapInArrow(
            partial(_duplicate_span_batches, length),
            "block bigint, row bigint, start bigint, end bigint",
        )
    )
    passthrough_fields = [
        field for field in blocks.schema if field.name in ("doc_id", "rest")
    ]
    result_ddl = "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, has_text boolean"
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    return blocks.map_with(spans, partial(_remove_spans, whole_characters), schema)


def _anchor_runs(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor hash of each run of windows sharing an anchor occurrence."""
    width = max(1, 2 * length // 3)
    sizes = np.diff(bounds)
    windows = np.maximum(sizes - length + 1, 0)
    is_window = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([windows, sizes - windows]).ravel(),
    )
    positions = np.arange(_WINDOWS_PER_STEP + length, dtype=np.uint64)
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        hashes = _rolling_hashes(
            data[base : base + _WINDOWS_PER_STEP + length - 1], width
        )
        minimizers = _sliding_minimum(
            (hashes & ~_POSITION_MASK) | positions[: len(hashes)], length - width + 1
        )
        is_valid = is_window[base : base + len(minimizers)]
        run_offsets = arrays.run_offsets(arrays.run_start_mask(minimizers, is_valid))
        valid_runs = np.flatnonzero(is_valid[run_offsets[:-1]])
        firsts = run_offsets[valid_runs]
        runs.append(
            (
                base + firsts,
                run_offsets[valid_runs + 1] - firsts,
                hashes[minimizers[firsts] & _POSITION_MASK],
            )
        )
    firsts, counts, anchors = map(np.concatenate, zip(*runs))
    return firsts, counts, arrays.mix64(anchors)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes at each position by repeatedly combining hashes of half the width."""
    current_width = 8 if width >= 8 else 1
    hashes = arrays.mix64(
        arrays.sliding_uint64(data)[:-7] if current_width == 8 else data
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * np.uint64(
            pow(int(arrays.GOLDEN_RATIO_64), current_width, 2**64)
        )
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchors(length: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all anchor occurrences, and the subset in texts longer than `LONG_TEXT_BYTES`."""
    data, bounds = arrays.unpack(block["text"])
    firsts, _, anchors = _anchor_runs(data, bounds, length)
    return (
        anchors,
        anchors[
            np.diff(bounds)[np.searchsorted(bounds, firsts, "right") - 1]
            > LONG_TEXT_BYTES
        ],
    )


def _find_candidate_pieces(
    length: int, buckets: int, max_anchor_count: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Return a block's candidate duplicate pieces, each with a `route` shared by equal windows across the corpus."""
    data, bounds = arrays.unpack(block["text"])
    firsts, windows, anchors = _anchor_runs(data, bounds, length)
    counts, group_keys = FingerprintCounts(answers, buckets).look_up(anchors)
    firsts, windows, anchors, group_keys, counts = (
        x[counts > 1] for x in (firsts, windows, anchors, group_keys, counts)
    )
    is_rare = counts <= MAX_RARE_COUNT
    is_hot = ~is_rare & (counts > max_anchor_count)
    extract = partial(_extract_pieces, block, data, bounds, length)

    rare = np.flatnonzero(is_rare)
    gaps = firsts[rare] - arrays.lengths_to_offsets(windows[rare])[:-1]
    group_offsets = arrays.run_offsets(
        arrays.run_start_mask(
            group_keys[rare], gaps, np.searchsorted(bounds, firsts[rare], "right")
        )
    )
    group_starts = rare[group_offsets[:-1]]
    passages = extract(
        group_keys[group_starts],
        firsts[group_starts],
        arrays.segment_sums(windows[rare], group_offsets),
    )

    common, hot = (
        extract(anchors[mask], firsts[mask], windows[mask])
        for mask in (~is_rare & ~is_hot, is_hot)
    )
    common, common_duplicates = _split_duplicate_pieces(common)
    hot, hot_duplicates = _split_duplicate_pieces(hot)
    exploded, exploded_duplicates = _split_duplicate_pieces(
        _explode_windows(hot, length)
    )
    confirmed = _to_confirmed_duplicates(
        pa.concat_tables([common_duplicates, hot_duplicates, exploded_duplicates])
    )
    return pa.concat_tables([passages, common, exploded, confirmed])


def _extract_pieces(
    block: pa.Table,
    data: np.ndarray,
    bounds: np.ndarray,
    length: int,
    routes: np.ndarray,
    firsts: np.ndarray,
    windows: np.ndarray,
) -> pa.Table:
    rows = np.searchsorted(bounds, firsts, "right") - 1
    hashes = block["row_hash"].to_numpy()
    return pa.table(
        {
            "route": routes.astype(np.int64),
            "doc_order": block["doc_id"].fill_null(2**63 - 1).take(rows),
            # Duplicate rows share a hash and are adjacent, so add each row's index within its run to break the tie.
            "tie": hashes[rows] + rows - np.searchsorted(hashes, hashes[rows]),
            "start": firsts - bounds[rows],
            "windows": windows,
            "block": block["block"].take(rows),
            "row": rows,
            "bytes": _substrings(data, firsts, windows + length - 1),
        }
    )


def _substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    view = memoryview(data)
    joined = b"".join(
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return arrays.pack(
        np.frombuffer(joined, np.uint8), arrays.lengths_to_offsets(lengths)
    )


def _explode_windows(pieces: pa.Table, length: int) -> pa.Table:
    """Explode `pieces` into one piece per window, routed by the hash of the full window."""
    data, bounds = arrays.unpack(pieces["bytes"])
    starts, windows = arrays.columns_to_numpy(pieces, "start", "windows")
    firsts = arrays.concat_ranges(bounds[:-1], windows)
    return _with_columns(
        pieces.take(arrays.parent_indices(windows)),
        route=arrays.hash_spans(data, firsts, firsts + length).view(np.int64),
        start=arrays.concat_ranges(starts, windows),
        windows=np.ones_like(firsts),
        bytes=_substrings(data, firsts, np.full_like(firsts, length)),
    )


def _split_duplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split pieces into first occurrences and exact duplicates, whose bytes do not need to be shuffled."""
    pieces = pieces.sort_by([(name, "ascending") for name in _OCCURRENCE_SORT_KEYS])
    codes = pieces["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = arrays.run_start_mask(np.maximum.accumulate(codes))
    return pieces.filter(is_first), pieces.filter(~is_first)


def _to_confirmed_duplicates(copies: pa.Table) -> pa.Table:
    """Merge adjacent known duplicates, set their bytes to null, and route them evenly across partitions."""
    copies = copies.sort_by([("row", "ascending"), ("start", "ascending")])
    rows, tiebreakers, starts, windows = arrays.columns_to_numpy(
        copies, "row", "tie", "start", "windows"
    )
    group_offsets = arrays.run_offsets(
        arrays.run_start_mask(rows, starts - arrays.lengths_to_offsets(windows)[:-1])
    )
    group_starts = group_offsets[:-1]
    return _with_columns(
        copies.take(group_starts),
        route=tiebreakers[group_starts] + starts[group_starts],
        windows=arrays.segment_sums(windows, group_offsets),
        bytes=pa.nulls(len(group_starts), pa.binary()),
    )


def _with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def _duplicate_span_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges to remove, given pieces sorted by route. Each suffix array covers a few complete routes."""
    buffer, buffer_bytes, last_route = [], 0, None
    for batch in arrays.split_batches(batches, "bytes", SUFFIX_ARRAY_BYTES // 4):
        # A hot window can arrive once from every block, but only its first occurrence needs to be buffered.
        content, (routes, starts, windows) = batch["bytes"], arrays.columns_to_numpy(
            batch, "route", "start", "windows"
        )
        matches_previous = np.append(
            False, pc.equal(content[1:], content[:-1]).fill_null(False)
        ) & (windows == 1)
        is_confirmed = matches_previous | content.is_null().to_numpy(
            zero_copy_only=False
        )
        confirmed = np.flatnonzero(is_confirmed)
        yield _build_span_batch(
            batch, confirmed, starts[confirmed], windows[confirmed] + length - 1
        )

        route_end = int(np.count_nonzero(routes == last_route))
        if buffer_bytes >= SUFFIX_ARRAY_BYTES and route_end < len(batch):
            yield _spans_by_suffix_array(
                [*buffer, batch[:route_end].filter(~is_confirmed[:route_end])], length
            )
            buffer = []
            buffer_bytes = 0
            batch = batch[route_end:]
            is_confirmed = is_confirmed[route_end:]
        buffer.append(batch.filter(~is_confirmed))
        buffer_bytes = buffer_bytes + buffer[-1].nbytes
        last_route = routes[-1]
    if buffer:
        yield _spans_by_suffix_array(buffer, length)


def _spans_by_suffix_array(
    batches: list[pa.RecordBatch], length: int
) -> pa.RecordBatch:
    pieces = pa.concat_batches(batches)
    routes, windows = arrays.columns_to_numpy(pieces, "route", "windows")
    is_route_start = arrays.run_start_mask(routes)
    is_singleton = is_route_start & np.roll(is_route_start, -1) & (windows == 1)
    pieces = pieces.filter(~is_singleton).sort_by(
        [(name, "ascending") for name in _OCCURRENCE_SORT_KEYS]
    )
    (data, bounds), (starts, windows) = arrays.unpack(
        pieces["bytes"]
    ), arrays.columns_to_numpy(pieces, "start", "windows")

    # Mark every window as a duplicate, then unmark the first occurrence in each group of equal windows.
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[arrays.concat_ranges(bounds[:-1], windows)] = True
    suffixes, group_offsets = SuffixArray(data, length).equal_prefixes(is_duplicate)
    is_duplicate[np.minimum.reduceat(suffixes, group_offsets[:-1])] = False

    firsts, ends = arrays.find_true_runs(is_duplicate, bounds)
    indices = np.searchsorted(bounds, firsts, "right") - 1
    return _build_span_batch(
        pieces,
        indices,
        starts[indices] + firsts - bounds[indices],
        ends - firsts + length - 1,
    )


def _build_span_batch(
    pieces: pa.RecordBatch, indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    row_keys = {name: pieces[name].take(indices) for name in ("block", "row")}
    return pa.record_batch(row_keys | {"start": starts, "end": starts + lengths})


def _remove_spans(whole_characters: bool, block: pa.Table, spans: pa.Table) -> pa.Table:
    data, bounds = arrays.unpack(block["text"])
    rows, starts, ends = arrays.columns_to_numpy(spans, "row", "start", "end")
    starts = bounds[rows] + starts
    ends = bounds[rows] + ends
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[bounds] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_offsets = arrays.run_offsets(
        arrays.run_start_mask(rows) | (starts > np.roll(max_ends, 1))
    )
    rows = rows[group_offsets[:-1]]
    starts = starts[group_offsets[:-1]]
    ends = max_ends[group_offsets[1:] - 1]

    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(rows, np.arange(len(bounds)))
    ranges = pa.StructArray.from_arrays(
        [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
    )
    result_columns = {
        "n_bytes": np.diff(bounds),
        "spans": pa.ListArray.from_arrays(span_offsets, ranges),
        "kept": arrays.pack(
            data[keep_mask],
            bounds - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        ),
        "has_text": block["text"].is_valid(),
    }
    return pa.table(
        {name: block[name] for name in block.column_names if name in ("doc_id", "rest")}
        | result_columns
    )
