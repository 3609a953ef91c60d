"""Register warehouse tables in the SQL catalog so dashboards and users can query them by name."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from perilbook.sources.tables import LOAD_COLUMN, AppendTable, load_folder_name
from perilbook.warehouse import Warehouse

PARTITIONS_PER_STATEMENT = 500


def publish_tables(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register the current version of every written table, with one schema per layer, and return the names.

    Run this after the jobs. ``prefix`` distinguishes environments, as in ``test_gold.daily_activity``.
    The tables are external, so dropping one from the catalog does not delete its files.
    """
    published = []
    for short_name, table in warehouse.tables().items():
        name = f"{prefix}{short_name}"
        root = table.folder.qualified()
        if isinstance(table, AppendTable):
            if not (load_ids := table.loads()):
                continue
            schema = table.schema().add(LOAD_COLUMN, "long")
            partition_col = LOAD_COLUMN
            folders = {str(load_id): load_folder_name(load_id) for load_id in load_ids}
        elif version := table.version():
            schema = StructType.fromJson(version.schema)
            partition_col = table.partition_by
            folders = version.folders
        else:
            continue
        _register_table(warehouse.spark, name, schema, root, partition_col, folders)
        published.append(name)
    return published


def _register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    root: str,
    partition_by: str | None,
    folders: Mapping[str, str],
) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is taken by a table or view that is not external")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")

    create_sql = f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
    if partition_by is None:
        spark.sql(f"{create_sql} {_location_clause(root, *folders.values())}")
        return
    spark.sql(f"{create_sql} PARTITIONED BY ({partition_by}) {_location_clause(root)}")
    clauses = (
        f"PARTITION ({partition_by} = {value}) {_location_clause(root, path)}"
        for value, path in folders.items()
    )
    while batch := " ".join(islice(clauses, PARTITIONS_PER_STATEMENT)):
        spark.sql(f"ALTER TABLE {name} ADD {batch}")


def _location_clause(*segments: str) -> str:
    path = "/".join(segments).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{path}'"
