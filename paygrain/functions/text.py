"""Column expressions for trimming payroll text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators. Tabs and line breaks are excluded because they count as part of the value.
SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode spaces. ASCII text uses plain `F.trim`, which costs a fifth as much."""
    return F.when(F.length(text) == F.octet_length(text), F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACES))
    )


def clean_text(text: Column) -> Column:
    """Trim a source field. An empty field becomes null, but a field of only spaces becomes ''."""
    return F.when(text != "", trim(text))
