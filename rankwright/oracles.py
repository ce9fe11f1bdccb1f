"""DuckDB SQL that states what some jobs return, over the input tables
registered as views under their table names. Used by the tests as an
independent statement of each result."""

from __future__ import annotations

import importlib.resources


def sql(name: str) -> str:
    return importlib.resources.files("rankwright.sql").joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    folder = importlib.resources.files("rankwright.sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
