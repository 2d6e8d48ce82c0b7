"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``sql/`` is named after the job it describes and reads the landed
tables as views of the same names.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    folder = resources.files("wickline.jobs") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
