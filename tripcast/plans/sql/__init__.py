"""DuckDB SQL stating what each query returns, over the input tables as views.

One file per query, named after it.  The tests run these against DuckDB and
compare with the Spark jobs; they are a second, independent statement of the
result, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Every query that has SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
