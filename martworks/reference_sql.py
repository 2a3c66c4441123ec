"""DuckDB reference SQL: an independent statement of what each query returns.

Each ``.sql`` file under ``martworks/operators/*/sql/`` defines one relation,
named after the file, as a single ``SELECT`` over the raw tables
(``raw_orders`` ...) and other relations. ``reference_sql()`` turns each
query into one self-contained statement: the relations it depends on,
found by name, become a ``WITH`` list in dependency order.

The tests run these statements in DuckDB over the same Parquet files and
compare the results with the Spark queries.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_SQL_DIRS = ("silver", "gold", "analytics")

# Relations that are building blocks only, not published queries.
_INTERNAL = re.compile(r"^(raw_.*_text|.*_tagged|.*_clean|orders_base)$")


@lru_cache(maxsize=1)
def relations() -> dict[str, str]:
    """Every relation's SELECT text by name."""
    root = Path(__file__).parent / "operators"
    found: dict[str, str] = {}
    for folder in _SQL_DIRS:
        for path in sorted((root / folder / "sql").glob("*.sql")):
            found[path.stem] = path.read_text().strip()
    return found


def _dependencies(name: str, rel: dict[str, str]) -> list[str]:
    words = set(re.findall(r"\b[a-z_][a-z0-9_]*\b", rel[name]))
    return sorted(w for w in words if w in rel and w != name)


def compose(name: str) -> str:
    """One statement computing relation ``name`` from the raw tables."""
    rel = relations()
    ordered: list[str] = []
    visiting: set[str] = set()

    def visit(n: str) -> None:
        if n in ordered:
            return
        if n in visiting:
            raise ValueError(f"cycle through {n}")
        visiting.add(n)
        for dep in _dependencies(n, rel):
            visit(dep)
        visiting.discard(n)
        ordered.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{rel[n]}\n)" for n in ordered)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def reference_sql() -> dict[str, str]:
    """Statement per published query name."""
    return {name: compose(name) for name in relations() if not _INTERNAL.match(name)}
