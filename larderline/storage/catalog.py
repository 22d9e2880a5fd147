"""DDL helpers for external tables over Spark output. All operations are metadata-only."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def column_definitions(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL column list for ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def columns(spark: SparkSession, name: str) -> str:
    """Return the ``column_definitions`` of a registered table."""
    return column_definitions(spark.table(name))


def create_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    file_format: str,
    location: str,
    comment: str,
    partition_column: str | None = None,
) -> None:
    """Register an external table. Partitions must be added separately."""
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {file_format} {partition_clause} "
        "LOCATION :location COMMENT :comment",
        {"location": location, "comment": comment},
    )


def add_partitions(
    spark: SparkSession, name: str, column: str, folders: Mapping[str, str]
) -> None:
    """Register a folder, relative to the table location, for each integer partition value."""
    clauses = [
        f"PARTITION ({column} = {int(value)}) LOCATION '{folder}'"
        for value, folder in folders.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def set_table_location(
    spark: SparkSession, name: str, location: str, comment: str
) -> None:
    """Atomically change an unpartitioned table's location, preserving grants and properties."""
    _require_external(spark, name)
    spark.sql(f"ALTER TABLE {name} SET LOCATION :location", {"location": location})
    spark.sql(f"COMMENT ON TABLE {name} IS :comment", {"comment": comment})


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table within its namespace, dropping any existing table named ``new_name``."""
    drop_table(spark, new_name)
    name_without_catalog = ".".join(new_name.split(".")[-2:])
    spark.sql(f"ALTER TABLE {name} RENAME TO {name_without_catalog}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        spark.sql(f"DROP TABLE {name}")


def _require_external(spark: SparkSession, name: str) -> None:
    """Reject managed tables: this library never creates them, and dropping one deletes its data."""
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and was not made by this library")
