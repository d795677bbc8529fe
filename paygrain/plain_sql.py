"""Reference implementations of each query in plain, single-node DuckDB SQL.

The statements are in each package's `sql` folder. They favour straightforward constructs, such as whole-table
windows and self-joins, and share no code with the Spark queries, so they serve as an independent test oracle.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "sources" / "shared_terms.sql"


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared common table expressions, such as `listed_employees`, to `statement`."""
    return f"{_SHARED_CTES_PATH.read_text()}SELECT * FROM (\n{statement.strip()}\n)"


def load_statements() -> dict[str, str]:
    """Load the complete statements, keyed by query name. They read the input tables as views of the same names."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
