"""assetlake: a Spark-native medallion lake for field-asset CRM exports.

The package turns landed CRM exports of a charging-station network (assets,
cases, accounts, technical controls, equipment, plugs, construction jobs)
into bronze, silver and gold tables.  Every step is a lazy DataFrame plan:

* ``sources``   - reading exports and query-response documents, layer tables,
                  snapshots and key-based upserts.
* ``functions`` - Column expressions (text clean-up, time parsing, rules).
* ``operators`` - reusable DataFrame -> DataFrame steps (schema, filters,
                  lookups, best-record selection, set operations).
* ``plans``     - the nine station tables, the three layers, the full and
                  incremental refresh runs and the quality reports.
* ``streaming`` - the case change feed applied as a Structured Streaming upsert.
* ``jobs``      - ready-made jobs of ``(spark, export_dir)`` over a folder of
                  landed Parquet exports.
"""

from assetlake.session import configure_session

__all__ = ["configure_session"]
