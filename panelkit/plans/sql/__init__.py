"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the same result as the job of that name over
views named after the tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


import re

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """The SQL of ``name``; ``{{other}}`` inside it is replaced by the SQL of ``other``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
