"""DuckDB statements that state what a job returns, over views named after the staging tables.

They serve as independent checks of the Spark plans: the same rules written a
second way, in a second engine.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
