"""Ready-made jobs over a folder of named tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
table per name (``click_log.parquet``, ``item_feed.parquet``,
``click_messages.parquet``, ``item_messages.parquet``, ``staged_clicks.parquet``,
``prod_clicks.parquet``), and returns a DataFrame.  Jobs that write (quarantine,
staging, topics, stream sinks) write under the session's shared checkpoint
folder.  Where a job's result can be stated in SQL, the statement sits beside
the job, in the sibling ``*_sql.py`` module, as ``<JOB NAME>_SQL``; the tests
run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

import importlib

_SQL_MODULES = ("cleansing_sql", "joins_sql", "checks_sql", "reports_sql", "messages_sql", "streams_sql")


def reference_sql_statements() -> dict[str, str]:
    """Every job's reference SQL statement (DuckDB dialect), by job name."""
    out: dict[str, str] = {}
    for mod in _SQL_MODULES:
        module = importlib.import_module(f"{__name__}.{mod}")
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value.strip()
    return out
