"""SQL statements that state what a query returns, kept beside the code of the query.

Each ``<query>.sql`` file is DuckDB SQL over the input tables registered as
views under their own names.  They document a query's result in plain SQL and
serve as independent checks of the Spark implementation.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("aqflow.operators", "aqflow.plans", "aqflow.streaming")


def reference_sql(name: str) -> str | None:
    """The SQL of query ``name``, or None when the query has none."""
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text(encoding="utf-8")
    return None


def all_reference_sql() -> dict[str, str]:
    """Every query name with SQL, mapped to it."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
