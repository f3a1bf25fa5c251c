"""One table over a folder of Parquet files whose columns or types changed between writes.

Processed tables are appended to run after run, sometimes by other tools. Later runs
add columns, and a column that was entirely null in one run is often stored with a
placeholder type. Spark's schema merging covers added columns; conflicting types make it
fail. Tasks then read the files' footers, one type is chosen for each column, and tasks
read the files into it, so callers see a single table.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from funnelkit.sources.files import list_files, storage_uri

log = logging.getLogger(__name__)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def common_type(types: list[T.DataType]) -> T.DataType:
    """The one type a column takes across files: kept when all agree, widened otherwise.

    Integral types widen to ``bigint`` and numeric types to ``double``; any other
    disagreement (text beside a number, a placeholder type beside a string) becomes
    ``string``, which loses no value. A column without a type in any file is text.
    """
    distinct = []
    for t in types:
        if t not in distinct and t != T.NullType():
            distinct.append(t)
    if len(distinct) == 1:
        return distinct[0]
    if distinct and all(isinstance(t, _INTEGRAL) for t in distinct):
        return T.LongType()
    if distinct and all(isinstance(t, _NUMERIC) for t in distinct):
        return T.DoubleType()
    return T.StringType()


def _folder_values(name: str) -> dict[str, str]:
    """The ``key=value`` parts of a file's path."""
    return dict(part.split("=", 1) for part in name.split("/")[:-1] if "=" in part)


def _stored_fields(files: DataFrame, uri: str) -> DataFrame:
    """(file, position, name, type) of every column in the files' footers and folder names, types as Spark's JSON."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with storage.open_input_file(f"{base}/{name}") as file:
                    fields = [(f.name, from_arrow_type(f.type).json()) for f in pq.read_schema(file)]
                fields += [(k, '"long"' if v.isdecimal() else '"string"') for k, v in _folder_values(name).items()]
                yield pa.RecordBatch.from_pylist(
                    [{"file": name, "position": i, "name": k, "type": t} for i, (k, t) in enumerate(fields)],
                    pa.schema([("file", pa.string()), ("position", pa.int32()), ("name", pa.string()), ("type", pa.string())]))

    return files.mapInArrow(read, "file string, position int, name string, type string")


def _cast(column: pa.Array, target: pa.DataType) -> pa.Array:
    if column.type == target:
        return column
    if pa.types.is_string(target) and pa.types.is_nested(column.type):
        return pa.array([None if v is None else json.dumps(v, default=str) for v in column.to_pylist()], target)
    return pc.cast(column, target)


def _read_as(files: DataFrame, uri: str, schema: T.StructType) -> DataFrame:
    """The rows of all files with the columns of ``schema``; a column that a file lacks is null there."""
    target = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = pafs.FileSystem.from_uri(uri)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            folders = _folder_values(name)
            with storage.open_input_file(f"{base}/{name}") as file:
                for rows in pq.ParquetFile(file).iter_batches(batch_size=4096):
                    stored = {n: rows.column(n) for n in rows.schema.names}
                    stored |= {k: pa.array([v] * len(rows)) for k, v in folders.items()}
                    yield pa.RecordBatch.from_arrays(
                        [_cast(stored[f.name], f.type) if f.name in stored else pa.nulls(len(rows), f.type) for f in target], schema=target)

    return files.mapInArrow(read, schema)


def read_drifting_parquet(spark: SparkSession, root: str, view_name: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Every row of every Parquet file under ``root`` as one table, registered as ``view_name`` if given.

    Columns missing from some files are null there. With ``schema`` the table has exactly those
    columns, whatever types the files hold; otherwise it has all columns, in order of
    appearance with files taken by name, each with its ``common_type``. Folder names of the
    form ``key=value`` are columns too.
    """
    table = None
    if schema is None:
        try:
            table = spark.read.option("mergeSchema", "true").parquet(root)
        except Exception as err:
            if "CANNOT_MERGE_SCHEMAS" not in str(err) and "Failed to merge" not in str(err):
                raise
            log.info("column types differ between files under %s; reading them into common types", root)
    if table is None:
        uri, files = storage_uri(spark, root), list_files(spark, root, "*.parquet").select("source_file").repartition("source_file")
        if schema is None:
            fields = _stored_fields(files, uri).groupBy("name").agg(F.collect_set("type").alias("types"), F.min(F.struct("file", "position")).alias("first"))
            schema = T.StructType([T.StructField(r.name, common_type([T._parse_datatype_json_string(t) for t in r.types]))
                                   for r in fields.orderBy("first").collect()])
        table = _read_as(files, uri, schema)
    if view_name:
        table.createOrReplaceTempView(view_name)
    return table
