"""DuckDB statements of what some queries return, used to test them.

Each ``NAME.sql`` states one query's result over tables registered as views
under their own names; ``{ctes}`` expands to the shared building blocks in
``current_posts_cte.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "current_posts_cte.sql"


def statement(name: str) -> str:
    """The DuckDB statement for ``name`` with shared blocks expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    shared = (_HERE / _SHARED).read_text()
    body = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    return text.replace("{ctes}", body)


def available() -> list[str]:
    """Names that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _SHARED)
