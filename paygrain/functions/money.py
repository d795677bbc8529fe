"""Currency parsing, rounding and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygrain.functions.text import SPACES

PAY_TYPE = "decimal(12,2)"
TOTAL_PAY_TYPE = "decimal(22,2)"

_STANDARD_AMOUNT_PATTERN = r"\A\$[0-9,]{1,10}+\.[0-9][0-9]\z"
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def _strip_currency_formatting(text: Column) -> Column:
    return F.translate(F.btrim(text, F.lit(SPACES)), "$,", "")


def parse_pay(text: Column) -> Column:
    """Parse a dollar string as decimal(12,2), rounding half away from zero. Return null if missing or malformed.

    Nearly all amounts look like '$52,310.40' and take a fast path that skips the general regex. Amounts far below
    a cent are zeroed before the decimal cast, which would try to expand an exponent such as 1e-999999999.
    """
    numeric_text = _strip_currency_formatting(text)
    return (
        F.when(
            text.rlike(_STANDARD_AMOUNT_PATTERN),
            F.replace(F.substr(text, F.lit(2)), F.lit(",")),
        )
        .when(~numeric_text.rlike(_NUMBER_PATTERN), None)
        .when(F.abs(numeric_text.try_cast("double")) < 0.001, "0")
        .otherwise(numeric_text)
        .try_cast(PAY_TYPE)
    )


def is_malformed(text: Column, pay: Column) -> Column:
    """Check whether non-empty `text` failed to parse into `pay`. Missing pay is not malformed."""
    return pay.isNull() & text.isNotNull() & (text != "")


def why_unparsed(text: Column) -> Column:
    """Return the failure reason for an unparsed pay string: 'missing', 'too_large' or 'not_a_number'."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(_strip_currency_formatting(text).rlike(_NUMBER_PATTERN), "too_large")
        .otherwise("not_a_number")
    )


def cut_to_cents(amount: Column) -> Column:
    """Truncate a decimal amount toward zero to whole cents, so a median of 1.015 is published as 1.01."""
    return (
        F.when(amount < 0, F.ceil(amount, 2))
        .otherwise(F.floor(amount, 2))
        .cast(PAY_TYPE)
    )


def whole_dollars(amount: Column) -> Column:
    """Round to the nearest whole dollar, with ties rounded away from zero."""
    return F.round(amount).cast("bigint")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))
