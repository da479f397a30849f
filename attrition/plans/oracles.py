"""oracle SQL (DuckDB dialect) for the jobs whose results can be stated exactly.

Each ``sql/<job>.sql`` computes what the job of that name returns, over
views named like the input tables. ``{{name}}`` includes ``sql/<name>.sql``
as a subquery; files starting with ``_`` are shared fragments.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def sql_text(name: str) -> str:
    """The SQL of one job with includes expanded."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    return _INCLUDE.sub(lambda m: sql_text(m.group(1)), text)


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {name: sql_text(name) for name in oracle_names()}
