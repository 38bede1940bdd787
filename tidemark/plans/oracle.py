"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``<job>.sql`` file in this folder is a query over the raw tables,
registered as views under their names.  A query may use ``valid_points``,
the validated point rows, or ``wide_points``, those of the wide CSV files; the
loader adds them as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SQL_DIR = HERE / "sql"

#: Tables that queries share, and the files that define them.
SHARED = {"valid_points": "valid_points.sql"}


def _strip_comments(text: str) -> str:
    """The query without its leading comment lines."""
    lines = text.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";")


def with_shared(text: str) -> str:
    """``text`` with every shared table that it names in front."""
    text = _strip_comments(text)
    for name, file in SHARED.items():
        if name in text:
            head = f"WITH {name} AS (\n{_strip_comments((SQL_DIR / file).read_text())}\n)"
            text = f"{head},\n{text[4:].lstrip()}" if text[:4].upper() == "WITH" else f"{head}\n{text}"
    return text


def oracle_query(name: str) -> str:
    """The reference SQL of job ``name``."""
    return with_shared((SQL_DIR / f"{name}.sql").read_text())


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every job that has one."""
    return {
        p.stem: oracle_query(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem != "valid_points"
    }
