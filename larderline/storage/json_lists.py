"""Write JSON files that each contain a single object with an arbitrarily large list."""

import json
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larderline.storage.files import (
    make_folder,
    qualify_path,
    read_blocks,
    remove_folder,
    write_blocks,
)
from larderline.storage.scratch import new_scratch_folder

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_WRITE = 1_000


def write_json_lists(
    objects: DataFrame, items: DataFrame, list_key: str, folder: str
) -> None:
    """Write one file per ``path`` in ``objects``, with its ``fields`` and a list at ``list_key``.

    The list contains each ``item`` for that path, ordered by ``position``. Items are sorted and
    written to part files in parallel, then concatenated block by block into the output file.
    """
    spark = objects.sparkSession
    output_uri = qualify_path(spark, folder)
    scratch_uri = new_scratch_folder(spark, "parts")
    make_folder(output_uri)
    make_folder(scratch_uri)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, rows in groupby(_rows(batches), itemgetter("path")):
            first_row = next(rows)
            part_uri = f"{scratch_uri}/{uuid.uuid4().hex}"
            write_blocks(part_uri, _serialize_items(first_row, rows))
            yield pa.RecordBatch.from_pylist([first_row | {"text": part_uri}])

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            prefix = (
                f"{row['heading'].removesuffix('}')},{json.dumps(list_key)}:[".encode()
            )
            blocks = chain([prefix], _joined(row["parts"]), [b"\n]}"])
            write_blocks(f"{output_uri}/{row['path']}", blocks)
        return iter(())

    json_df = items.selectExpr(
        "path", "bigint(position) AS position", "to_json(item) AS text"
    )
    sorted_df = json_df.repartitionByRange("path", "position").sortWithinPartitions(
        "path", "position"
    )
    files_df = (
        sorted_df.mapInArrow(write_parts, json_df.schema)
        .unionByName(objects.selectExpr("path", "to_json(fields) AS heading"), True)
        .groupBy("path")
        .agg(
            expr("max(heading) AS heading"),
            expr(
                "array_compact(sort_array(collect_list(struct(position, text))).text) AS parts"
            ),
        )
    )
    try:
        files_df.mapInArrow(concat_parts, "path string").write.format("noop").mode(
            "append"
        ).save()
    finally:
        remove_folder(scratch_uri)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _serialize_items(
    first_row: dict, remaining_rows: Iterator[dict]
) -> Iterator[bytes]:
    yield f"\n{first_row['text']}".encode()
    while rows := list(islice(remaining_rows, _ITEMS_PER_WRITE)):
        yield "".join(f",\n{row['text']}" for row in rows).encode()


def _joined(part_uris: Iterable[str]) -> Iterator[bytes]:
    for index, part_uri in enumerate(part_uris):
        yield b"," if index else b""
        yield from read_blocks(part_uri)
