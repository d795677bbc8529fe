"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = (
    "an ble cho der eß fi gü hat ing ja ko lé mon ñu or pra qui rst sch ti".split()
)

# Names used by output and intermediate columns, plus one that differs from `text` only in case.
CONFLICTING_COLUMN_NAMES = "TEXT block row rest rank count size key score kept fingerprint length shard node component_id a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word replacements, deletions or duplications to `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + 1] = rng.choice(
            [[generate_text(rng.randrange(10**9), 1)], [], [words[idx]] * 2]
        )
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows with null or duplicate IDs and null, empty, blank, long, repetitive, duplicate or Unicode text."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (2, generate_text(2, 40)),
        (None, duplicate_text),
        (None, generate_text(3, 30)),
        (None, None),
        (3, None),
        (4, ""),
        (5, " \t\n\x0b\x0c\r "),
        (6, "one"),
        (7, "ONE"),
        (
            -8,
            "It's  I'LL,we've. 12,345.6 İstanbul ΟΔΟΣ e\u0301 \u00a0x\u2003 \x1c\x85 日本語 🙂 \0\0 <|endoftext|>\n\n",
        ),
        (2**62, generate_text(4, 30_000)),
        (9, "a" * 5000),
        (10, "ab cd " * 2000),
    ]


def table(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from `rows`, with extra columns to test for name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_col = pa.array(
        [None if i % 2 else "extra" for i in range(len(rows))], pa.string()
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, extra_col))
    ).repartition(num_partitions)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, optionally selecting only `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
