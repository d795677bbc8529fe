"""Small input tables for tests. All names, amounts and corrupted files are synthetic."""

import json
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygrain.sources.tables import SCHEMAS

TITLES = ["TEACHER"] * 8 + [
    "COACH",
    "COACH",
    "AIDE",
    "Teacher",
    "GUIDANCE-HS",
    "99",
    "",
    "ÉCOLE",
    "𝔸IDE",
    "ＡIDE",
]
EDGE_CASE_TITLES = ['CLERK "B", EAST', "COACH\\ASST", "\tCOOK", "#1"]
TITLE_SUFFIXES = [""] * 14 + [
    "-0",
    "-0",
    " 204",
    " 260",
    " 000",
    " 149",
    " 301",
    "-0 204",
    " 204-0",
    "-0-0",
    " 2600",
    "  183",
]
PADDING = [""] * 8 + [" ", "\xa0", "\N{IDEOGRAPHIC SPACE} "]
EDGE_AMOUNTS = [
    "$25,000.00",
    "$165,000.01",
    "-$5",
    "$0.00",
    "1.2E+04",
    " $1,2,34.505",
    "\t7.",
    ".5",
]
GOOD_AMOUNTS = ["$3,500.00"] * 6 + EDGE_AMOUNTS
BAD_AMOUNTS = [
    "$",
    "N/A",
    "($5.00)",
    "1_000",
    "  ",
    "$12,345,678,901.00",
    "١٢",
    "1e",
    "$1.2.3",
]
MALFORMED_LINES = ["", "", " ", 'A"B,1', '"A,1', '"A"x,1', ",,,,"]
HEADERS = [["Position", "Gross"]] * 12 + [
    ["Gross", "Position"],
    [" POSITION ", " gross", "Gross"],
    ["Unit_Name", "Position", "", "Gross"],
    ["Last_Name", "Position", " first ", "Gross", "LAST_NAME"],
    ["site,name,code", "Position", "Gross"],
    ["Name", "Gross"],
    ["Name"],
    ["Job", "Gross"],
]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a DDL string or an input table name. Decimals may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def coerce_value(value, field: pa.Field):
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    records = [
        {
            f.name: coerce_value(value, f)
            for value, f in zip(row, arrow_schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples, with the same schema the table readers return."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).withColumnRenamed(
        "role_text", "role"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Tables not in `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after Monday 5 January 2026, 00:00 UTC."""
    return datetime(2026, 1, 5, tzinfo=UTC) + timedelta(days=offset)


class EdgeCaseTables:
    """Generates tables with a high rate of nulls, ties, duplicates, unusual strings and malformed files."""

    def __init__(self, seed: int, num_employees: int = 400):
        self.random = random.Random(seed)
        self.people = num_employees

    def all(self) -> dict[str, list[tuple]]:
        employees, roles = self.released()
        return {
            "payroll_listing": [
                (*self.release(), self.positions("\n"), self.gross(0.02))
                for _ in range(self.people)
            ],
            "source_files": self.deliveries(),
            "released_employees": employees,
            "released_roles": roles,
            "districts": [
                (d, f"No. {d % 5}", self.pick(1, 1, 2, None), self.pick(None, 0, 9))
                for d in range(2, 15)
            ],
            "bundle_manifests": [
                (bundle_id, 1, self.manifest()) for bundle_id in range(30)
            ],
            "bundle_files": self.bundle_files(),
            "column_docs": [
                ("roles", "role", "A job."),
                ("roles", "role_seq", ""),
                ("employees", "positions", None),
            ],
            "role_families": [
                ("TEACHER", "instruction"),
                ("COACH", "activities"),
                ("", "none"),
                ("UNHELD", "office"),
            ],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def release(self) -> tuple[int, int]:
        return (
            (2, 2023)
            if self.sometimes(0.33)
            else (self.random.randint(1, 12), self.pick(2021, 2023, 2024))
        )

    def role(self, line_break: str = "") -> str:
        title = self.pick(
            *TITLES, self.pick(*EDGE_CASE_TITLES), f"CODE{self.random.randrange(9)}X"
        )
        return (
            title
            + self.pick(*TITLE_SUFFIXES)
            + (line_break if self.sometimes(0.03) else "")
        )

    def positions(self, line_break: str) -> str | None:
        num_roles = self.pick(1, 1, 2, 4)
        roles = [
            self.pick(*PADDING) + self.role(line_break) + self.pick(*PADDING)
            for _ in range(num_roles)
        ]
        return None if self.sometimes(0.04) else ";".join(roles)

    def gross(self, invalid_rate: float) -> str | None:
        if self.sometimes(invalid_rate):
            return self.pick(*BAD_AMOUNTS)
        if self.sometimes(0.04):
            return self.pick(None, "")
        return self.pick(
            self.pick(*GOOD_AMOUNTS), f"${self.random.randrange(20_000_000) / 100:,.2f}"
        )

    def csv_text(self) -> str | None:
        def format_field(value: str | None) -> str:
            needs_quotes = re.search('[",]', value or "") or self.sometimes(0.1)
            return (
                '"' + (value or "").replace('"', '""') + '"'
                if needs_quotes
                else value or ""
            )

        def generate_value(column: str) -> str | None:
            values_by_column = {
                "position": self.positions("\r "),
                "gross": self.gross(0.02),
            }
            return values_by_column.get(
                column.strip().lower(), self.pick("Madeup", "", "Not, Real")
            )

        header = self.pick(*HEADERS)
        records = [
            [generate_value(column) for column in header]
            for _ in range(self.pick(0, 1, 2, 6, 6))
        ]
        lines = [
            ",".join(map(format_field, fields))
            for fields in (header, *records, *records[:1])
        ]
        if self.sometimes(0.3):
            lines.insert(
                self.random.randrange(len(lines) + 1), self.pick(*MALFORMED_LINES)
            )
        line_end = self.pick("\n", "\r\n")
        text = (
            self.pick("", "", "\ufeff") + line_end.join(lines) + self.pick("", line_end)
        )
        return self.pick(None, "", "\n", "\ufeff") if self.sometimes(0.06) else text

    def deliveries(self) -> list[tuple]:
        day_offsets = (0, 0, 3, 6.99999, 7, 40)
        files = [
            (i, *self.release(), day(self.pick(*day_offsets)), self.csv_text())
            for i in range(self.people // 4)
        ]
        overlapping_csvs = [
            "Position,Gross\nA,1\n,\nB,2",
            "Gross,Position\n$2.00, B\n,\n1.0,A",
            "Position,Gross\nA,1",
        ]
        files += [
            (9000 + i, 30, 2025, day(i // 2), text)
            for i, text in enumerate(overlapping_csvs * 2)
        ]
        return files + self.random.choices(files, k=len(files) // 4)

    def released(self) -> tuple[list[tuple], list[tuple]]:
        employees, roles = [], []
        for employee_id in range(1, 2 * self.people, 2):
            employee_roles = [
                self.role("\r\n").strip(" ")
                for _ in range(self.pick(0, 1, 1, 1, 2, 3, 5))
            ]
            day_counts = [
                int(role[-3:]) if re.search(r" \d{3}\Z", role) else None
                for role in employee_roles
            ]
            for role_seq, (role, day_count) in enumerate(
                zip(employee_roles, day_counts), start=1
            ):
                base_role = re.sub(r"(-0)?( \d{3})?\Z", "", role)
                suffix = "-0" if role.endswith("-0") else None
                row = [
                    employee_id,
                    1 if self.sometimes(0.05) else role_seq,
                    role,
                    base_role,
                    day_count,
                    suffix,
                ]
                if self.sometimes(0.08):
                    row[self.pick(2, 3)] = None
                roles += [tuple(row)] * self.pick(*[1] * 20, 0, 2)
            random_pay = self.random.randrange(9_000_000) / 100
            gross_pay = self.pick(
                *[random_pay] * 9, 3500, 3500, None, self.pick(0, -20.01, 900_000)
            )
            if not self.sometimes(0.04):
                max_days = self.pick(
                    *[max(filter(None, day_counts), default=None)] * 9, 180
                )
                employees.append(
                    (
                        employee_id,
                        "; ".join(employee_roles) or self.pick(None, ""),
                        max_days,
                        gross_pay,
                        self.release()[0],
                    )
                )
        return employees, roles

    def manifest(self) -> str | None:
        def make_resource(path: str) -> dict:
            documented_fields = [{"description": "Text."}] * 6
            fields = [
                self.pick(*documented_fields, {"description": self.pick("", None)}, {})
                for _ in "ab"
            ]
            return {
                "path": path,
                **self.pick({"schema": {"fields": fields}}, {"schema": {}}, {}),
            }

        text = json.dumps(
            {
                "title": "Pay",
                "resources": [
                    make_resource("a.csv"),
                    make_resource(self.pick("a.csv", "b.csv")),
                ],
            }
        )
        invalid_manifests = (
            None,
            "",
            text[:-1],
            text + " x",
            f"[{text}]",
            text.replace('"', "'"),
            '{"resources": {}}',
            "{}",
        )
        return self.pick(text, text, '{"resources": []}', self.pick(*invalid_manifests))

    def bundle_files(self) -> list[tuple]:
        file_names = [
            "dataset-metadata.json",
            "a.csv",
            "b.csv",
            "A.csv",
            "c.CSV",
            ".hidden",
        ]
        headers = ["id,pay"] * 4 + [
            None,
            "",
            '\ufeff"Name",name',
            'first,"broken',
            '"site,name"',
            " LAST ,x\r\n",
        ]
        return [
            (b, name, self.pick(*headers))
            for b in range(2, 33)
            for name in file_names[: self.pick(2, 2, 3, 6)]
        ]
