"""Tests that shards hold each document exactly once, use a keyed shuffle, and support resumable reads and writes."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from paygrain.llm import byte_bpe, feistel, training_shards
from paygrain.llm.blocks import BLOCK_BYTES_SETTING
from paygrain.llm.queries import BYTE_BPE_RANKS
from paygrain.llm.vocabularies import vocabulary_path
from tests.llm.corpora import make_edge_case_rows, generate_text, table, collect_tuples

ROWS = make_edge_case_rows() + [
    (100 + seed, generate_text(seed, seed)) for seed in range(50)
]


def write(spark, output_dir: Path, rows=ROWS, **overrides):
    settings = {
        "sequence_length": 128,
        "shard_sequences": 100,
        "waves": 2,
        "key": 7,
    } | overrides
    return training_shards.write_shards(
        table(spark, rows), str(output_dir), vocabulary_path(BYTE_BPE_RANKS), **settings
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "with space"
    return output_dir, write(spark, output_dir).orderBy("slot").collect()


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(feistel.permute(np.arange(size), size, key=1)) == list(range(size))


def test_permutation_shuffles_and_depends_on_key():
    first, second = (feistel.permute(np.arange(5000), 5000, key) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([np.arange(5000), first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_shards_decode_to_original_documents(written):
    output_dir, index = written
    sequences = list(training_shards.read_sequences(str(output_dir)))
    assert [(row.slot, row.ids_crc32) for row in index] == list(
        enumerate(map(zlib.crc32, sequences))
    )
    unshuffled_index = sorted(index, key=lambda row: row.sequence)
    assert [row.slot for row in unshuffled_index] == feistel.permute(
        np.arange(len(index)), len(index), 7
    ).tolist()

    vocabulary = [
        *byte_bpe.parse_ranks(
            Path(os.environ["TOKENIZER_DIR"], BYTE_BPE_RANKS).read_bytes()
        ),
        b"\xff",
    ]
    stream = b"".join(
        vocabulary[token_id]
        for row in unshuffled_index
        for token_id in sequences[row.slot][: row.n_tokens]
    )
    assert Counter(stream.split(b"\xff")[:-1]) == Counter(
        (text or "").encode() for _, text in ROWS
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_reading_resumes_at_any_slot(written):
    output_dir, index = written
    for slot in (99, 100, 250, len(index)):
        sequences = training_shards.read_sequences(str(output_dir), first_slot=slot)
        assert list(map(zlib.crc32, sequences)) == [
            row.ids_crc32 for row in index[slot:]
        ]
    shard_bytes = sorted(output_dir.glob("*.bin"))[index[250].shard].read_bytes()
    assert (
        zlib.crc32(shard_bytes[index[250].byte_offset :][:256]) == index[250].ids_crc32
    )


def test_resuming_interrupted_write_produces_identical_files(
    spark, written, tmp_path, monkeypatch, configure
):
    original_write = training_shards._write_wave
    attempted_batches = []

    def fail_on_second_call(stream, folder, layout, shards):
        attempted_batches.append(shards)
        if len(attempted_batches) == 2:
            raise InterruptedError
        return original_write(stream, folder, layout, shards)

    monkeypatch.setattr(training_shards, "_write_wave", fail_on_second_call)
    with pytest.raises(InterruptedError):
        write(spark, tmp_path)
    assert not (tmp_path / training_shards.MANIFEST_FILE).exists()

    configure(BLOCK_BYTES_SETTING, "20000")
    assert write(spark, tmp_path, ROWS[::-1]).orderBy("slot").collect() == written[1]
    assert attempted_batches[2:] == attempted_batches[1:2]
    assert all(
        (tmp_path / shard.name).read_bytes() == shard.read_bytes()
        for shard in written[0].glob("*.bin")
    )


def test_handles_empty_input_and_rejects_conflicting_output_directory(
    spark, written, tmp_path
):
    assert not collect_tuples(write(spark, tmp_path, []))
    assert not list(training_shards.read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write(spark, written[0], ROWS[:3])
