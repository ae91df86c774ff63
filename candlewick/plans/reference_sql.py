"""DuckDB SQL that states the results of the queries whose output SQL can express
exactly.  Each ``<query>.sql`` file in this folder reads the input tables as views
named after them (``stored_prices``, ``session_stamps``, ...).  The SQL follows
the plain reading of each query -- join first, window over everything -- and is
used to test the Spark plans, which are shaped for scale instead."""

from __future__ import annotations

from importlib import resources


def text(name: str) -> str:
    """The SQL of one query."""
    return resources.files("candlewick.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have SQL."""
    return sorted(p.name[:-4] for p in resources.files("candlewick.plans").iterdir() if p.name.endswith(".sql"))
