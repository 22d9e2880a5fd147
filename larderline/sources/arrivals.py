"""A streaming source for landing folders with very many small files.

Spark's built-in file source makes a dozen sequential lookups per file on the driver, which takes
far longer than reading a small file. Here the driver lists the folder once per batch and records
new filenames in numbered file lists. A batch covers a range of lists, with one partition per list.
"""

import json
import sys
import time
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from larderline import settings
from larderline.concurrency import task_count
from larderline.storage.files import (
    COLON_PLACEHOLDER,
    list_file_sizes,
    qualify_path,
    read_files,
    read_text,
    write_text,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_FILES_PER_TASK = 10_000
_MAX_BYTES_PER_TASK = 16 * 1024 * 1024
# An offset covers all files landed by this timestamp; 0 if some were deferred to the next batch.
_COMPLETE_AT = "complete_at"


def stream_new_files(
    spark: SparkSession, folder: str, suffix: str, ledger: str
) -> DataFrame:
    """Stream the ``filename`` and ``content`` of each file that ``read_folder`` would read, once.

    File lists are stored in ``ledger``, a folder that belongs to a single stream's checkpoint.
    """
    spark.dataSource.register(_FileArrivalDataSource)
    files = spark.readStream.load(
        format=_FileArrivalDataSource.name(),
        folder=qualify_path(spark, folder),
        suffix=suffix,
        ledger=qualify_path(spark, ledger),
        batch_bytes=settings.STREAM_BATCH_BYTES.get(spark),
        cores=task_count(spark),
    )
    return files.withColumn("filename", translate("filename", COLON_PLACEHOLDER, ":"))


def may_have_backlog(query: StreamingQuery, cutoff: float) -> bool:
    """Return whether a stopped stream may have unread files that landed by the ``cutoff`` time.

    With the ``availableNow`` trigger, Spark runs only one batch of a Python data source.
    """
    progress = query.lastProgress
    sources = json.loads(progress.json)["sources"] if progress else []
    offsets = [source["endOffset"] for source in sources if source["numInputRows"]]
    return any(
        isinstance(end, dict) and end.get(_COMPLETE_AT, cutoff) < cutoff
        for end in offsets
    )


class _FileArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "larderline_arrivals"

    def schema(self) -> str:
        return "filename string, content binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FileArrivalStreamReader(self.options)


class _FileArrivalStreamReader(DataSourceStreamReader):
    """A reader whose file lists are committed, and immutable, only once their offset is saved."""

    def __init__(self, options: Mapping[str, str]):
        self._folder = options["folder"]
        self._suffix = options["suffix"]
        self._ledger = options["ledger"]
        self._batch_bytes = int(options["batch_bytes"])
        self._cores = int(options["cores"])

    def initialOffset(self) -> dict:
        return {"lists": 0, _COMPLETE_AT: 0}

    def latestOffset(self) -> dict:
        offset_json = read_text(f"{self._ledger}/offset.json")
        offset = json.loads(offset_json) if offset_json else self.initialOffset()
        listed_at = time.time()
        new_files = self._unlisted(offset["lists"])
        if not new_files:
            return offset
        batch = next(_chunk_files(new_files, len(new_files), self._batch_bytes))
        files_per_task = min(len(batch) // self._cores + 1, _MAX_FILES_PER_TASK)
        num_lists = offset["lists"]
        for chunk in _chunk_files(batch, files_per_task, _MAX_BYTES_PER_TASK):
            write_text(f"{self._ledger}/{num_lists}.json", json.dumps(list(chunk)))
            num_lists += 1
        offset = {
            "lists": num_lists,
            _COMPLETE_AT: listed_at if len(batch) == len(new_files) else 0,
        }
        write_text(f"{self._ledger}/offset.json", json.dumps(offset))
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(list_id) for list_id in range(start["lists"], end["lists"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filenames = self._names(partition.value)
        contents = pa.array(read_files(self._folder, filenames), pa.binary())
        yield pa.record_batch({"filename": filenames, "content": contents})

    def _names(self, list_id: int) -> list[str]:
        return json.loads(read_text(f"{self._ledger}/{list_id}.json"))

    def _unlisted(self, num_lists: int) -> dict[str, int]:
        """Return the sizes of ingestible files absent from the first ``num_lists`` file lists."""
        file_sizes = {
            name: size
            for name, size in list_file_sizes(self._folder)
            if size and name.endswith(self._suffix) and not name.startswith(("_", "."))
        }
        for list_id in range(num_lists):
            for name in self._names(list_id):
                file_sizes.pop(name, None)
        return file_sizes


def _chunk_files(
    file_sizes: Mapping[str, int], max_files: int, max_bytes: int
) -> Iterator[dict[str, int]]:
    """Group consecutive files into chunks within both limits. Oversized files get a chunk each."""
    chunk, chunk_bytes = {}, 0
    for name, size in file_sizes.items():
        if chunk and (len(chunk) == max_files or chunk_bytes + size > max_bytes):
            yield chunk
            chunk, chunk_bytes = {}, 0
        chunk[name] = size
        chunk_bytes += size
    yield chunk
