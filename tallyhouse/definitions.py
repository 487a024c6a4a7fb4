"""Reference SQL that defines the expected results of the built-in queries.

The statements run on DuckDB against the source tables and are not designed to scale. They serve as
an independent check on the Spark jobs and a concise specification of each one. A query's SQL is in
``sql/<query>.sql`` in its package. If its surrogate key values are arbitrary, the file is
``sql/<query>_without_keys.sql`` and covers only the other columns.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(query: Callable, suffix: str = "") -> str | None:
    """Return the self-contained SQL for a query function, or ``None`` if there is none."""
    package = query.__module__.rpartition(".")[0]
    sql_path = files(package) / "sql" / f"{query.__name__}{suffix}.sql"
    return with_warehouse_ctes(sql_path.read_text()) if sql_path.is_file() else None


def with_warehouse_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``facts``, to a statement.

    A statement that redefines a source table can repeat them with ``{warehouse_tables}``.
    """
    shared_ctes = (
        files("tallyhouse.plans") / "sql" / "warehouse_tables.sql"
    ).read_text()
    return f"{shared_ctes}\nSELECT * FROM (\n{statement.replace('{warehouse_tables}', shared_ctes)})"
