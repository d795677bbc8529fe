"""Role parsing for the semicolon-delimited position field, such as 'CLERK 204; COACH-0'.

A role may end in a day count (a space and three digits) or in the suffix '-0'. Districts do not document
what the suffix means, so both are extracted without being interpreted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygrain.functions.text import SPACES, trim

SEPARATOR = ";"
SUFFIX = "-0"

# Matches optional padding before the next separator or the end of the field. \p{Zs} matches SPACES.
_END_OF_ROLE = r"\p{Zs}*+(?=;|\z)"


def split_roles(positions: Column) -> Column:
    """Split `positions` into trimmed roles, preserving order, empty entries and duplicates. Null stays null."""
    return F.transform(F.split(positions, SEPARATOR), trim)


def role_count(positions: Column) -> Column:
    """Count the listed roles, returning 0 for null."""
    return F.coalesce(F.array_size(F.split(positions, SEPARATOR)), F.lit(0)).cast(
        "bigint"
    )


def has_multiple_roles(positions: Column) -> Column:
    """Check whether more than one role is listed."""
    return positions.contains(SEPARATOR)


def first_role(positions: Column) -> Column:
    """Return the first listed role, including its day count and suffix."""
    return trim(F.substring_index(positions, SEPARATOR, 1))


def _ends_in_digit(role: Column) -> Column:
    """Check for a trailing digit. Roles without one have no day count or suffix and can skip the regex."""
    return F.substring(role, -1, 1).between("0", "9")


def day_count(role: Column) -> Column:
    """Extract a role's contract days, or null if absent. The value is not range-checked."""
    return F.when(
        _ends_in_digit(role) & role.rlike(r" [0-9]{3}\z"),
        F.substring(role, -3, 3).cast("int"),
    )


def role_suffix(role: Column) -> Column:
    """Return '-0' if the role ends with that suffix, otherwise null."""
    return F.when(role.endswith(SUFFIX), SUFFIX)


def role_base(role: Column) -> Column:
    """Extract the base title: 'CLERK-0 204' becomes 'CLERK', but 'CLERK 204-0' becomes 'CLERK 204'."""
    title = F.regexp_replace(role, r"(?:-0)?(?: [0-9]{3})?\z", "")
    return F.when(_ends_in_digit(role), F.btrim(title, F.lit(SPACES))).otherwise(role)


def day_counts(positions: Column) -> Column:
    """Extract all day counts without splitting the field. Return null or an empty array if there are none."""
    matches = F.regexp_extract_all(
        positions, F.lit(r"[^;\p{Zs}]\p{Zs}* ([0-9]{3})" + _END_OF_ROLE)
    )
    return F.when(positions.rlike(" [0-9]"), matches.cast("array<int>"))


def contract_days(positions: Column) -> Column:
    """Return an employee's contract length: the maximum day count across their roles, or null."""
    return F.array_max(day_counts(positions))


def suffixed_role_count(positions: Column) -> Column:
    """Count the listed roles that end with the suffix."""
    return F.when(
        positions.contains(SUFFIX),
        F.regexp_count(positions, F.lit(SUFFIX + _END_OF_ROLE)),
    ).otherwise(0)


def blank_base_count(positions: Column) -> Column:
    """Count the listed roles with a blank title, such as the second role in 'AIDE;' or 'AIDE; -0'."""
    blank_pattern = r";\p{Zs}*+(?:-0(?: [0-9]{3})?)?" + _END_OF_ROLE
    prefixed = F.concat(F.lit(SEPARATOR), positions)
    return F.when(
        prefixed.rlike(blank_pattern), F.regexp_count(prefixed, F.lit(blank_pattern))
    ).otherwise(0)


def role_words(base_role: Column) -> Column:
    """Tokenise a base role into distinct uppercase words. One without letters or digits is kept as a single token."""
    words = F.array_distinct(
        F.regexp_extract_all(F.upper(base_role), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    )
    return F.when(F.size(words) > 0, words).otherwise(F.array(base_role))
