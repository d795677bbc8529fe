"""Exceptions raised by payroll jobs."""


class PayrollError(Exception):
    """Base class for all errors raised explicitly by the library."""


class MissingInputError(PayrollError, FileNotFoundError):
    """A required source, table or layer does not exist."""


class SourceHeaderError(PayrollError):
    """A source header contains personal-name columns, or is missing the position or gross column."""


class MalformedRecordError(PayrollError):
    """A CSV file has invalid quoting, or a record whose field count differs from the header's."""


class MalformedPayError(PayrollError):
    """A dollar string could not be parsed in strict mode."""


class QualityGateError(PayrollError):
    """At least one quality check failed, so publishing is blocked."""

    def __init__(self, failed_checks: list[str]):
        super().__init__(
            f"publishing is blocked by failed checks: {', '.join(failed_checks)}"
        )
        self.failed_checks = failed_checks


class BundleError(PayrollError):
    """An upload directory does not match the expected bundle contents."""
