"""Versioned catalog tables with comments, overwritten without modifying files in use by readers.

Spark's built-in overwrite deletes a table before writing the new rows. This module writes to a new
folder first and then updates the table location. A failed write therefore leaves the table intact,
and a job can read the table it overwrites. The current folders are also recorded in a metadata file
alongside the data, so a session without a persistent metastore can re-register the table.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from larderline.operators.expectations import Rules, failure_count_exprs
from larderline.storage import catalog, files
from larderline.storage.scratch import register_cleanup, new_scratch_folder

log = logging.getLogger(__name__)

BATCH = "batch_id"
_WHOLE_TABLE = ""
_CURRENT_METADATA_FILE = "_current.json"
_COUNTS_SCHEMA = (
    "dataset string, batch_id bigint, expectation string, total bigint, failed bigint"
)


@dataclass(frozen=True)
class Table:
    """A table definition. Rows that fail its ``expectations`` are counted on write, not dropped."""

    name: str
    comment: str
    expectations: Rules = field(default_factory=dict)
    partition_column: str | None = None
    format: str = "parquet"


@dataclass(frozen=True)
class _TableMetadata:
    """A table's DDL schema, partition folders and writer-defined properties (``notes``)."""

    columns: str
    folders: dict[str, str]
    notes: dict[str, str]


class Warehouse:
    """Manages the tables in a namespace, creating it if needed. Assumes one writer per table.

    An instance deletes the folders it wrote once they are two versions old, so streaming jobs do
    not fill the disk. It never deletes folders from earlier runs; see ``superseded_folders``.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", namespace, re.ASCII):
            raise ValueError(
                f"A namespace is 'schema' or 'catalog.schema', not {namespace!r}"
            )
        sql_args = {"location": files.qualify_path(spark, location)} if location else {}
        location_clause = "LOCATION :location" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}", sql_args
        )
        self.spark = spark
        self.namespace = namespace
        self.location = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
        self._registered: dict[str, _TableMetadata] = {}
        self._own_folders: dict[str, set[str]] = defaultdict(set)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary namespace in the scratch folder, for runs that persist nothing."""
        warehouse = cls(
            spark,
            f"larderline_{uuid.uuid4().hex}",
            new_scratch_folder(spark, "warehouse"),
        )
        register_cleanup(
            lambda: spark.sql(f"DROP NAMESPACE {warehouse.namespace} CASCADE")
        )
        return warehouse

    def folder(self, name: str) -> str:
        """Create a warehouse folder for landed files or stream checkpoints and return its URI."""
        uri = f"{self.location}/files/{name}"
        files.make_folder(uri)
        return uri

    def read(self, table: Table) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.table(self._register(table))

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return self._layout(table.name) is not None

    def comment(self, table: Table) -> str:
        """Return the table comment from the catalog."""
        return self.spark.catalog.getTable(self._register(table)).description

    def notes(self, table: Table) -> Mapping[str, str]:
        """Return the writer-defined properties, or an empty mapping if the table is missing."""
        metadata = self._layout(table.name)
        return metadata.notes if metadata else {}

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted partition values of a partitioned table."""
        return sorted(map(int, self._layout(table.name).folders))

    def expectation_counts(self) -> DataFrame:
        """Return the failure counts recorded for the current data, per table, batch and rule."""
        return self.spark.read.schema(_COUNTS_SCHEMA).json(self.folder("expectations"))

    def replace(self, table: Table, rows: DataFrame, **properties: str) -> DataFrame:
        """Overwrite the entire table with ``rows`` and read it back."""
        folders = self._write(table, rows)
        self._publish(
            table, _TableMetadata(catalog.column_definitions(rows), folders, properties)
        )
        return self.read(table)

    def create_if_missing(
        self, table: Table, schema_ddl: str, **properties: str
    ) -> None:
        """Create an empty partitioned table. ``schema_ddl`` excludes the partition column."""
        if not self.exists(table):
            self._publish(
                table,
                _TableMetadata(
                    f"{schema_ddl}, {table.partition_column} bigint", {}, properties
                ),
            )

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[int]
    ) -> None:
        """Overwrite the given partitions with ``rows``, dropping any that end up empty."""
        self._swap(table, self._write(table, rows), partitions)

    def truncate(self, table: Table) -> None:
        """Remove all rows from a partitioned table, if it exists."""
        if metadata := self._layout(table.name):
            self._swap(table, {}, metadata.folders)

    def append(self, table: Table, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch to a table partitioned by ``BATCH`` and read the batch back.

        Rewriting a batch overwrites its partition, so retries are idempotent.
        """
        self.create_if_missing(table, catalog.column_definitions(rows))
        batch_df = rows.withColumn(BATCH, lit(batch_id))
        self._swap(table, self._write(table, batch_df, batch_id), [batch_id])
        return self.read(table).where(f"{BATCH} = {batch_id}").drop(BATCH)

    def superseded_folders(self) -> list[str]:
        """List folders that no table references. They are safe to delete when no job is running."""
        unused = []
        for name in files.list_names(f"{self.location}/tables"):
            metadata = self._layout(name)
            active = (
                {folder.split("/")[0] for folder in metadata.folders.values()}
                if metadata
                else set()
            )
            versions = set(files.list_names(self._root(name))) - {
                _CURRENT_METADATA_FILE
            }
            unused += [
                f"{self._root(name)}/{version}" for version in sorted(versions - active)
            ]
        return unused

    def _write(
        self, table: Table, rows: DataFrame, batch_id: int | None = None
    ) -> dict[str, str]:
        """Write a new version and return each partition's folder, relative to the table root."""
        version = uuid.uuid4().hex
        folder = f"{self._root(table.name)}/{version}"
        observation = Observation()
        if table.expectations:
            rows = rows.observe(observation, *failure_count_exprs(table.expectations))
        rows.write.save(folder, table.format, partitionBy=table.partition_column)
        if table.expectations:
            self._record_failures(table, batch_id, observation.get)
        if table.partition_column is None:
            new_folders = {_WHOLE_TABLE: version}
        else:
            partition_names = [name for name in files.list_names(folder) if "=" in name]
            new_folders = {
                name.partition("=")[2]: f"{version}/{name}" for name in partition_names
            }
        self._own_folders[table.name].update(new_folders.values())
        return new_folders

    def _record_failures(
        self, table: Table, batch_id: int | None, counts: Mapping[str, int]
    ) -> None:
        label = table.name if batch_id is None else f"{table.name}-batch-{batch_id}"
        common_fields = {
            "dataset": table.name,
            "batch_id": batch_id,
            "total": counts["total"],
        }
        lines = []
        for rule in table.expectations:
            log.info(
                "%s: %d of %d rows fail %s", label, counts[rule], counts["total"], rule
            )
            lines.append(
                json.dumps(
                    {**common_fields, "expectation": rule, "failed": counts[rule]}
                )
            )
        files.write_text(
            f"{self.folder('expectations')}/{label}.json", "\n".join(lines)
        )

    def _swap(
        self, table: Table, new_folders: dict[str, str], partitions: Collection
    ) -> None:
        current = self._layout(table.name)
        replaced = set(map(str, partitions))
        retained = {
            value: folder
            for value, folder in current.folders.items()
            if value not in replaced
        }
        self._publish(
            table,
            _TableMetadata(current.columns, retained | new_folders, current.notes),
        )

    def _publish(self, table: Table, metadata: _TableMetadata) -> None:
        root = self._root(table.name)
        previous = self._layout(table.name) or metadata
        files.write_text(
            f"{root}/{_CURRENT_METADATA_FILE}", json.dumps(asdict(metadata))
        )
        self._register(table)
        owned_folders = self._own_folders[table.name]
        for folder in owned_folders - {
            *metadata.folders.values(),
            *previous.folders.values(),
        }:
            files.remove_folder(f"{root}/{folder}")
            owned_folders.remove(folder)

    def _register(self, table: Table) -> str:
        """Sync the catalog with the table's current folders and return its qualified name."""
        name = f"{self.namespace}.{table.name}"
        metadata = self._layout(table.name)
        registered = self._registered.get(table.name)
        if metadata is None:
            raise LookupError(f"{name} has not been written yet")
        same_schema = registered is not None and registered.columns == metadata.columns
        if same_schema and registered.folders.items() <= metadata.folders.items():
            new_partitions = dict(metadata.folders.items() - registered.folders.items())
            catalog.add_partitions(
                self.spark, name, table.partition_column, new_partitions
            )
        elif not self.spark.catalog.tableExists(name):
            self._create(name, table, metadata)
        elif (
            table.partition_column is None
            and catalog.columns(self.spark, name) == metadata.columns
        ):
            catalog.set_table_location(
                self.spark, name, self._location(table, metadata), table.comment
            )
        else:
            catalog.drop_table(self.spark, f"{name}__next")
            self._create(f"{name}__next", table, metadata)
            catalog.rename_table(self.spark, f"{name}__next", name)
        self._registered[table.name] = metadata
        return name

    def _create(self, name: str, table: Table, metadata: _TableMetadata) -> None:
        location = self._location(table, metadata)
        partition_column = table.partition_column
        catalog.create_table(
            self.spark,
            name,
            metadata.columns,
            table.format,
            location,
            table.comment,
            partition_column,
        )
        if partition_column:
            catalog.add_partitions(self.spark, name, partition_column, metadata.folders)

    def _location(self, table: Table, metadata: _TableMetadata) -> str:
        return f"{self._root(table.name)}/{metadata.folders.get(_WHOLE_TABLE, '')}"

    def _layout(self, name: str) -> _TableMetadata | None:
        text = files.read_text(f"{self._root(name)}/{_CURRENT_METADATA_FILE}")
        return _TableMetadata(**json.loads(text)) if text else None

    def _root(self, name: str) -> str:
        return f"{self.location}/tables/{name}"
