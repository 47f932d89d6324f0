"""End-to-end jobs. Each public job is a function of (spark, tables_root) that
reads the extract tables under ``tables_root`` and returns a DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text that states what job ``name`` returns, over the extract tables as views."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
