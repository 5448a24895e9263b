"""Reference definitions of the analyses in DuckDB SQL.

Each ``sql/<name>.sql`` file states what the Spark job of the same name
returns, as plain SQL over a relation called ``master``; ``sql/master.sql``
defines that relation from the nine raw inputs.  The test suite runs both
engines on the same files and compares the rows.  The SQL is a statement of
the expected result, not an execution path: the jobs never run it.
"""

from __future__ import annotations

from importlib import resources

from marketlens.schemas import TIMESTAMP_COLUMNS


def load(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("marketlens.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of every reference query (the master itself excluded)."""
    folder = resources.files("marketlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "master.sql")


def with_master(name: str) -> str:
    """One self-contained query: the master definition followed by ``name``."""
    master = load("master").strip().rstrip(";")
    body = load(name).strip().rstrip(";")
    return f"WITH master AS (\n{master}\n)\nSELECT * FROM (\n{body}\n) AS answer"


def with_typed_times(name: str) -> str:
    """One self-contained query: ``name`` over ``typed_orders`` and ``typed_reviews``, the inputs with parsed times."""
    parts = []
    for table in ("market_orders", "reviews"):
        times = ", ".join(
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END AS {c}"
            for c in TIMESTAMP_COLUMNS[table]
        )
        parts.append(f"typed_{table.removeprefix('market_')} AS (SELECT * REPLACE ({times}) FROM {table})")
    return f"WITH {', '.join(parts)}\nSELECT * FROM (\n{load(name).strip()}\n) AS answer"
