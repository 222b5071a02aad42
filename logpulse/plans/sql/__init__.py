"""DuckDB SQL stating what each report returns, one file per report, named after
it.  The tables are views under their own names.  The test suite runs each
statement next to the Spark job on the same files and compares the results."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every report that has one."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
