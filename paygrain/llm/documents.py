"""Input schema for document tables, and helpers for passing extra columns through the operators.

A document has an integer `doc_id` and a `text`. Extra columns may have any name, including those of output columns:
an operator either ignores them or passes them through unchanged in a single struct column, `rest`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_typed_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Select the named columns and cast them to the given types. If a name is duplicated, use the first column."""
    return _rename_by_position(df).select(
        *(
            _first_column_named(df, name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as string."""
    return select_typed_columns(docs_df, doc_id="bigint", text="string")


def pack_rows(docs_df: DataFrame) -> DataFrame:
    """Pack each row into (doc_id, text, rest), from which `restore_rows` can rebuild it."""
    renamed_df = _rename_by_position(docs_df)
    passthrough_columns = [
        name
        for i, name in enumerate(renamed_df.columns)
        if i != docs_df.columns.index("text")
    ]
    return renamed_df.select(
        _first_column_named(docs_df, "doc_id").cast("bigint").alias("doc_id"),
        _first_column_named(docs_df, "text").cast("string").alias("text"),
        F.struct(*passthrough_columns).alias("rest"),
    )


def restore_rows(
    packed_df: DataFrame, docs_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of `docs_df` on rows from `pack_rows(docs_df)`, replacing any named in `overrides`."""
    exprs_by_name = {"text": F.col("text")} | overrides
    exprs_by_index = {
        docs_df.columns.index(name): expr
        for name, expr in exprs_by_name.items()
        if name in docs_df.columns
    }
    return packed_df.select(
        *(
            exprs_by_index.get(i, F.col(f"rest.c{i}")).alias(name)
            for i, name in enumerate(docs_df.columns)
        )
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def _first_column_named(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise ValueError(f"the table has no column {name!r}, only {df.columns}")
    return F.col(f"c{df.columns.index(name)}")
