"""Reference DuckDB queries used to independently validate plan output.

Each file in `sql/` is named after its plan and reads the raw inputs as views. A `{{name}}`
placeholder expands to the query in another file, usually a shared subquery in `sql/shared/`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_cross_check_sql(name: str, *extra_folders: Path) -> str:
    """Return a plan's cross-check SQL with all placeholders expanded."""
    for folder in (*extra_folders, SQL_FOLDER, SQL_FOLDER / "shared"):
        file = folder / f"{name}.sql"
        if file.exists():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_cross_check_sql(match[1], *extra_folders)})",
                file.read_text(encoding="utf-8"),
            )
    raise LookupError(f"No cross-check SQL for {name!r}.")


def list_cross_checked_plans(folder: Path = SQL_FOLDER) -> list[str]:
    """List the plans that have a cross-check query."""
    return sorted(file.stem for file in folder.glob("*.sql"))
