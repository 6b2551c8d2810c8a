"""Reference SQL (DuckDB dialect) that states what a query returns, for testing.

Each ``<name>.sql`` file beside a query's code holds one SELECT over the view
``readings``; the shared readings definition is prepended here. The SQL is a
statement of the result, not an execution path: the queries themselves run on
Spark.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_READINGS = (_ROOT / "sources" / "readings.sql").read_text()


def _find(name: str) -> Path:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0]


def reference_sql(name: str) -> str:
    """Full SQL text for ``name`` with the readings definition in front when it is used."""
    text = _find(name).read_text()
    body = "\n".join(ln for ln in text.splitlines() if not ln.startswith("--")).strip().rstrip(";")
    if "readings" not in body:
        return body
    prefix = "\n".join(ln for ln in _READINGS.splitlines() if not ln.startswith("--")).strip()
    if body[:4].upper() == "WITH":
        return prefix + ",\n" + body[4:].lstrip()
    return prefix + "\n" + body


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if p.stem != "readings")
