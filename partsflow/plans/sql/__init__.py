"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file computes one report over views named after the exports
(``ordenes``, ``detalle_cliente``, ...). The tests run it in DuckDB and compare its rows
with the Spark job's. The building blocks below spell out, in DuckDB, the same lenient
parsing rules the Spark jobs use.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every reference query in this folder."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
