"""Strict CSV parsing for district payroll files.

One leading byte-order mark is ignored, lines end in LF or CRLF, and empty lines are skipped. A field either
contains no quotes or is fully quoted, with inner quotes doubled. Spark's CSV reader repairs lines that violate
these rules, but ingestion must detect them, so lines are parsed with column expressions instead. All quantifiers
over field text are possessive to avoid backtracking and stack growth on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_LABEL = "position"
GROSS_LABEL = "gross"

# Header labels of columns that contain personal names.
NAME_LABELS = (
    "first_name",
    "last_name",
    "full_name",
    "first",
    "last",
    "name",
    "employee_name",
)

_BYTE_ORDER_MARK = "\ufeff"
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, header first."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def header_line(text: Column) -> Column:
    """Extract the first non-empty line without splitting the whole file."""
    return F.regexp_extract(
        text, rf"(?s)\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"), fields)


def unquote(field: Column) -> Column:
    """Unquote a field, preserving whitespace. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def join_fields(fields: Column) -> Column:
    """Join fields from `split_fields` into a line, quoting any that could be misparsed in a new position.

    An empty field could produce an empty line, a trailing CR could be read as part of the line ending, and a
    leading byte-order mark could be read as the file's own.
    """
    needs_quoting_pattern = rf"\A\z|\A{_BYTE_ORDER_MARK}|\r\z"
    escaped = F.transform(
        fields,
        lambda f: F.when(
            f.rlike(needs_quoting_pattern), F.concat(F.lit('"'), f, F.lit('"'))
        ).otherwise(f),
    )
    return F.array_join(escaped, ",")


def parse_header_labels(line: Column) -> Column:
    """Return unquoted, trimmed, lowercase header labels, or an empty array for a malformed or null header."""

    def normalise_label(field: Column) -> Column:
        padding_pattern = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"
        return F.lower(
            F.regexp_replace(F.coalesce(unquote(field), F.lit("")), padding_pattern, "")
        )

    return F.coalesce(F.transform(split_fields(line), normalise_label), F.array())


def find_name_labels(labels: Column) -> Column:
    """Return the distinct personal-name labels in `labels`. Matching is exact, so 'unit_name' is excluded."""
    return F.array_intersect(labels, F.lit(list(NAME_LABELS)))


def has_name_columns(labels: Column) -> Column:
    """Check whether a header has a personal-name column."""
    return F.arrays_overlap(labels, F.lit(list(NAME_LABELS)))


def lacks_pay_columns(labels: Column) -> Column:
    """Check whether a header is missing the position or gross column."""
    return ~(
        F.array_contains(labels, POSITION_LABEL) & F.array_contains(labels, GROSS_LABEL)
    )


def is_malformed_record(fields: Column, labels: Column) -> Column:
    """Check whether a record has invalid quoting or a field count that differs from the header's."""
    return ~F.array_size(fields).eqNullSafe(F.array_size(labels))


def label_index(labels: Column, label: str) -> Column:
    """Return the zero-based index of the first column with this label, or -1 if not found."""
    return F.array_position(labels, label).cast("int") - 1
