"""Reference SQL in DuckDB's dialect for the queries whose result SQL can state.

Each ``<query>.sql`` file computes, over the input tables registered as views
under their own names, what the job of the same name returns. The tests run
both and compare the rows. ``{warehouse}`` in a file stands for the common
table expressions of ``shared/warehouse.sql``: the facts, histories, enriched
transactions and rule labels that most queries start from.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one query."""
    folder = resources.files(__package__)
    shared = (folder / "shared" / "warehouse.sql").read_text(encoding="utf-8").strip()
    return (folder / f"{name}.sql").read_text(encoding="utf-8").replace("{warehouse}", shared)


def load_all() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    names = (entry.name for entry in resources.files(__package__).iterdir())
    return {name[:-4]: load(name[:-4]) for name in sorted(names) if name.endswith(".sql")}
