"""Equivalent SQL of the deterministic jobs, for DuckDB over the raw tables.

Each ``<job>.sql`` file states in plain SQL what the job of the same name
returns, so tests can compare the Spark plan with an independent engine.
The files may use these placeholders:

``{{current}}``
    current incidents (newest version per incident) with helper columns
    ``_t`` (incident time), ``_u`` (update time), ``_area``, ``_year`` and
    ``_month`` (first two characters of the date);
``{{feed}}``
    the change feed with the same helper columns;
``{{merged}}``
    the incident table with the change feed merged in;
``{{features}}``
    the count feature rows (area, year, month, total, listed, counts, label).
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        return "(" + _expand(_read(f"_{m.group(1)}")) + ")"

    return _PLACEHOLDER.sub(sub, text)


def oracle_sql(name: str) -> str:
    """The equivalent SQL of job ``name`` with its placeholders expanded."""
    return _expand(_read(name))


def oracle_queries() -> dict[str, str]:
    """All equivalent SQL, keyed by job name."""
    names = sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: oracle_sql(n) for n in names}
