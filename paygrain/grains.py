"""Transformations from raw payroll rows to the employee and role grains used downstream.

- A *listing* has one row per person with the raw `position_text` and `gross_text`. Identical rows represent
  different people, so they are never deduplicated.
- *Employees* have `positions` and `gross_pay`. Rows with malformed pay are excluded.
- *Roles* have one row per employee and listed job. Pay is at the employee grain and summing it over roles
  double-counts it, so payroll shares are grouped by *primary role*, the base title of the first listed role.
- A *release* is one district's payroll for one year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions import roles as role_text
from paygrain.functions.money import is_malformed, parse_pay
from paygrain.functions.text import clean_text, trim
from paygrain.operators.frames import with_materialized_columns
from paygrain.operators.id_ranges import IdRanges
from paygrain.operators.joins import lookup_join
from paygrain.operators.numbering import number_rows
from paygrain.operators.skew import ALL_GROUPS_HOT, HotGroups

RELEASE_KEYS = ("district_id", "pay_year")
GOLD_COLUMNS = ("employee_id", "positions", "contract_days", "gross_pay")
ROLE_COLUMNS = (
    "employee_id",
    "role_seq",
    "role",
    "role_base",
    "contract_days",
    "role_suffix",
)


def parse_listing(
    listing: DataFrame, passthrough_cols: Sequence[str] = RELEASE_KEYS
) -> DataFrame:
    """Parse each row into `positions`, `gross_pay` and a `malformed` flag, keeping any `passthrough_cols` present."""
    return with_materialized_columns(
        listing, _pay=parse_pay(F.col("gross_text"))
    ).select(
        *(name for name in passthrough_cols if name in listing.columns),
        clean_text(F.col("position_text")).alias("positions"),
        F.col("_pay").alias("gross_pay"),
        is_malformed(F.col("gross_text"), F.col("_pay")).alias("malformed"),
    )


def get_employees(listing: DataFrame) -> DataFrame:
    """Return typed, trimmed employee rows, dropping rows with malformed pay and any extra source columns."""
    return parse_listing(listing).filter(~F.col("malformed")).drop("malformed")


def get_paid_employees(listing: DataFrame) -> DataFrame:
    """Return the listing's employees with non-null pay."""
    return get_employees(listing).filter(F.col("gross_pay").isNotNull())


def get_malformed_rows(listing: DataFrame) -> DataFrame:
    """Return the raw rows that `get_employees` drops for malformed pay."""
    return listing.filter(
        is_malformed(F.col("gross_text"), parse_pay(F.col("gross_text")))
    )


def id_order() -> list[Column]:
    """Return the sort order for assigning IDs. Tied rows are identical, so the result is deterministic."""
    return [F.desc_nulls_last("gross_pay"), F.asc_nulls_last("positions")]


def with_employee_ids(
    employees: DataFrame,
    partition_cols: Sequence[str] = (),
    hot_groups: HotGroups = ALL_GROUPS_HOT,
) -> DataFrame:
    """Add `employee_id`, a 1-based row number by descending pay. IDs are not stable across builds."""
    return number_rows(employees, partition_cols, id_order(), "employee_id", hot_groups)


def explode_roles(employees: DataFrame) -> DataFrame:
    """Explode to one row per role without a shuffle, keeping the other columns. Null positions produce no rows."""
    passthrough_cols = [
        name for name in employees.columns if name not in ("positions", "contract_days")
    ]
    role = F.col("role")
    return (
        employees.select(
            *passthrough_cols,
            F.posexplode(F.split("positions", role_text.SEPARATOR)).alias(
                "_index", "_piece"
            ),
        )
        .select(
            *passthrough_cols,
            (F.col("_index") + 1).cast("bigint").alias("role_seq"),
            trim(F.col("_piece")).alias("role"),
        )
        .withColumns(
            {
                "role_base": role_text.role_base(role),
                "contract_days": role_text.day_count(role),
                "role_suffix": role_text.role_suffix(role),
            }
        )
    )


def with_primary_role(employees: DataFrame) -> DataFrame:
    """Add `primary_role`, derived from `positions`. It is null for employees without roles."""
    return employees.withColumn(
        "_first_role", role_text.first_role(F.col("positions"))
    ).select(
        *employees.columns,
        role_text.role_base(F.col("_first_role")).alias("primary_role"),
    )


def role_holders(employees: DataFrame) -> DataFrame:
    """Return employees with at least one role, adding their `primary_role`."""
    return with_primary_role(employees.filter(F.col("positions").isNotNull()))


def roles_per_employee(roles: DataFrame) -> DataFrame:
    """Count role rows per employee, including duplicates, as (employee_id, n_roles)."""
    return roles.groupBy("employee_id").agg(F.count("*").alias("n_roles"))


def contract_days_rollup(roles: DataFrame) -> DataFrame:
    """Return the maximum `contract_days` per `employee_id`, for the roughly 1 in 20 employees with a day count."""
    roles_with_days = roles.filter(F.col("contract_days").isNotNull())
    return roles_with_days.groupBy("employee_id").agg(
        F.max("contract_days").alias("contract_days")
    )


def gold_employees(
    employees: DataFrame, roles: DataFrame, id_ranges: IdRanges | None = None
) -> DataFrame:
    """Build the employee table in its published schema, with contract days rolled up from the role table.

    Passing the build's contiguous `id_ranges` greatly reduces shuffling and returns rows in ID order.
    """
    days_per_employee = contract_days_rollup(roles)
    joined = (
        id_ranges.join(employees, days_per_employee, "left")
        if id_ranges
        else employees.join(days_per_employee, "employee_id", "left")
    )
    return joined.select(*GOLD_COLUMNS)


def role_pay(
    employees: DataFrame, roles: DataFrame, id_ranges: IdRanges | None = None
) -> DataFrame:
    """Join each role row to its employee's full `gross_pay`, dropping rows with no matching employee.

    Passing the build's contiguous `id_ranges` greatly reduces shuffling.
    """
    pay = employees.select("employee_id", "gross_pay")
    return (
        id_ranges.join(roles, pay)
        if id_ranges
        else lookup_join(roles, pay, ["employee_id"])
    )


def published_primary_role() -> Column:
    """Return an aggregate for the primary role, taking the minimum `role_base` if several rows have `role_seq` 1."""
    return F.min(F.when(F.col("role_seq") == 1, F.col("role_base"))).alias(
        "primary_role"
    )


def primary_role_pay(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one row per employee with non-null pay and a `primary_role` in the role table."""
    first_roles = roles.filter(
        (F.col("role_seq") == 1) & F.col("role_base").isNotNull()
    )
    primary_roles = first_roles.groupBy("employee_id").agg(published_primary_role())
    return employees.filter(F.col("gross_pay").isNotNull()).join(
        primary_roles, "employee_id"
    )
