"""Register tables in the Spark catalog so SQL can query their current rows without a copy."""

from __future__ import annotations

import hashlib

from pyspark.sql.types import StructType

from cyclespark.operators.changes import ACTION, INSERTED, REMOVED
from cyclespark.operators.spans import build_span_condition
from cyclespark.sources.folders import Folder
from cyclespark.sources.tables import WRITE_NUMBER, Table


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(table: Table, name: str) -> None:
    """Register a table that is only appended to or overwritten as an external catalog table."""
    base_folders, change_folders = table.parts()
    if change_folders or len(base_folders) > 1:
        table.compact()
        base_folders, _ = table.parts()
    _register_external_table(
        name, table.schema, base_folders[0] if base_folders else table.folder / "empty"
    )


def register_merge_on_read_view(table: Table, name: str, parts_database: str) -> None:
    """Register an upserted table as a view that merges its changes into its base rows on read.

    Each folder is registered as an external table in ``parts_database``. Replacing the view
    switches readers to the new set of folders atomically.
    """
    spark = table.folder.spark
    prefix = f"{table.folder.name}_"
    active_parts = set()

    def register_part(folder: Folder, schema: StructType) -> str:
        part_name = prefix + hashlib.sha256(folder.uri.encode()).hexdigest()[:16]
        _register_external_table(f"{parts_database}.{part_name}", schema, folder)
        active_parts.add(part_name)
        return f"{parts_database}.{part_name}"

    base_folders, change_folders = table.parts()
    columns, key = (
        ", ".join(f"`{c}`" for c in names) for names in (table.schema.names, table.key)
    )
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {register_part(folder, table.schema)}"
        for folder in base_folders or [table.folder / "empty"]
    )
    if change_folders:
        changes_sql = " UNION ALL ".join(
            f"SELECT {columns}, {WRITE_NUMBER}, '{action}' AS {ACTION}"
            f" FROM {register_part(folder, table.change_schema)}"
            for action, folder in change_folders
        )
        if mask := table.mask():
            spans_table, retained_table = (
                register_part(*mask_part) for mask_part in mask
            )
            unchanged_sql = f"""
                SELECT /*+ BROADCAST(spans) */ {columns} FROM ({query})
                ANTI JOIN {spans_table} AS spans ON {build_span_condition(table.key)}
                UNION ALL
                SELECT {columns} FROM {retained_table}
            """
        else:
            superseded_sql = (
                f"SELECT {key} FROM ({changes_sql}) WHERE {ACTION} != '{INSERTED}'"
            )
            unchanged_sql = f"SELECT {columns} FROM ({query}) ANTI JOIN ({superseded_sql}) USING ({key})"
        # Keys are unique within a write, so deduplicate only when there are several writes.
        if len({folder.parent for _, folder in change_folders}) > 1:
            rank_sql = (
                f"row_number() OVER (PARTITION BY {key} ORDER BY {WRITE_NUMBER} DESC)"
            )
            changes_sql = f"SELECT * FROM (SELECT *, {rank_sql} AS age FROM ({changes_sql})) WHERE age = 1"
        latest_sql = (
            f"SELECT {columns} FROM ({changes_sql}) WHERE {ACTION} != '{REMOVED}'"
        )
        query = f"{unchanged_sql} UNION ALL {latest_sql}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
    for row in spark.sql(f"SHOW TABLES IN {parts_database} LIKE '{prefix}*'").collect():
        if row.tableName not in active_parts and not row.isTemporary:
            # Dropping an external table keeps its files, so in-flight reads are unaffected.
            spark.sql(f"DROP TABLE {parts_database}.{row.tableName}")


def _register_external_table(name: str, schema: StructType, folder: Folder) -> None:
    """Create or update an external table over all Parquet files under a folder."""
    spark = folder.spark
    if not folder.exists():
        folder.create()
    location = sql_string(folder.uri)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
        )
