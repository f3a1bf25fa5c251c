"""Single files on shared storage, written and listed by Spark's tasks.

Spark's own writers add line ends and choose file names. Landed documents have names of their own
and must stay as they came, byte for byte, so tasks write them through Arrow's file systems,
which cover local and network folders, HDFS and the object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.session import new_work_dir

# What a task reads at most, unless a single file is larger, and what it hands on at a time.
FILES_PER_TASK = 2_000
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20


def storage_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the storage it is on; the cluster's default one if it names none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    scheme, rest = uri.split(":", 1)
    return f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"


def path_exists(spark: SparkSession, name: str) -> bool:
    """Whether there is a file or folder ``name``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


class _NewFile:
    """A file below ``base`` that appears under its name once it is finished, with its folders.

    ``folders`` are those that the task has made so far.
    """

    def __init__(self, storage: pafs.FileSystem, base: str, name: str, folders: set[str]):
        if ".." in name.split("/"):
            raise ValueError("the name leads out of the folder")
        folder, _, last = f"{base}/{name}".rpartition("/")
        if folder not in folders:
            storage.create_dir(folder, recursive=True)
            folders.add(folder)
        self.storage, self.path, self.part = storage, f"{folder}/{last}", f"{folder}/.{last}.{uuid.uuid4().hex}"
        self.out = storage.open_output_stream(self.part)

    def write(self, text: str) -> None:
        self.out.write(text.encode())

    def finish(self) -> None:
        self.out.close()
        self.storage.move(self.part, self.path)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row (source_file, body) as the file ``root/source_file`` with exactly the body's UTF-8 bytes.

    A null body gives an empty file. A file appears whole or not at all, and a repeated task writes
    the same again. A file that can't be written doesn't stop the others. Returns
    (source_file, error) as recorded, error being null for written files.
    """
    uri = storage_uri(files.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (storage, base), folders = pafs.FileSystem.from_uri(uri), set()
        for batch in batches:
            errors = []
            for name, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                try:
                    file = _NewFile(storage, base, name, folders)
                    file.write(body or "")
                    file.finish()
                    errors.append(None)
                except Exception as err:
                    errors.append(f"{type(err).__name__}: {err}")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(errors, pa.string())], ["source_file", "error"])

    # A table of small documents often lies in a few splits, but each file takes time of its own.
    dealt = files.select("source_file", "body").repartition("source_file")
    return _recorded(dealt.mapInArrow(write, "source_file string, error string"))


def write_array_files(items: DataFrame, root: str, order: str) -> DataFrame:
    """Write the rows (source_file, body) of each file as one JSON array, sorted by the column ``order``.

    Otherwise like ``write_files``. A task writes a file item by item and never holds it whole. Returns
    (source_file, items, error).
    """
    uri = storage_uri(items.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (storage, base), folders = pafs.FileSystem.from_uri(uri), set()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for name, group in groupby(rows, key=lambda row: row[0]):
            count, error = 0, None
            try:
                file = _NewFile(storage, base, name, folders)
                for _, body in group:
                    file.write((", " if count else "[") + body)
                    count += 1
                file.write("]")
                file.finish()
            except Exception as err:
                error = f"{type(err).__name__}: {err}"
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count]), pa.array([error], pa.string())], ["source_file", "items", "error"])

    ordered = items.repartition("source_file").sortWithinPartitions("source_file", order).select("source_file", "body")
    return _recorded(ordered.mapInArrow(write, "source_file string, items long, error string"))


def _recorded(report: DataFrame) -> DataFrame:
    """``report`` written down, which runs the tasks behind it once."""
    path = new_work_dir(report.sparkSession, "written-files")
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def _hidden(name: str) -> bool:
    """Whether Spark's readers pass over files and folders of this name."""
    if name.startswith("_"):
        return "=" not in name and not name.startswith(("_metadata", "_common_metadata"))
    return name.startswith(".") or name.endswith("._COPYING_")


def list_files(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """(source_file, length) of every file below ``root`` whose name matches; what Spark's readers take for hidden is left out.

    Folders are listed by tasks, one level of the tree after the other.
    """
    uri, listing = storage_uri(spark, root), new_work_dir(spark, "listing")
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern.compile(name_glob).pattern()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = storage.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                found = [f for f in found if not _hidden(f.base_name)]
                found = [f for f in found if f.type == pafs.FileType.Directory or re.fullmatch(pattern, f.base_name, re.DOTALL)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                    pa.array([f.size for f in found], pa.int64())], ["source_file", "length"])

    schema = "source_file string, length long"
    folders, level = spark.createDataFrame([("",)], "source_file string"), 0
    while not folders.isEmpty():
        found = f"{listing}/level={level}"
        folders.repartition("source_file").mapInArrow(listed, schema).write.parquet(found)
        # Folders have no length.
        folders, level = spark.read.schema(schema).parquet(found).filter("length is null").select("source_file"), level + 1
    return spark.read.schema(schema).parquet(f"{listing}/level=*").filter("length is not null")


def read_files(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """(source_file, content) of the files that ``list_files`` finds, each read whole; compressed ones are unpacked.

    Tasks list and read the files, so neither the driver's memory nor its time grows with their number.
    """
    uri, files = storage_uri(spark, root), list_files(spark, root, name_glob)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = pafs.FileSystem.from_uri(uri)
        names, contents, size = [], [], 0

        def take() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], ["source_file", "content"])

        for batch in batches:
            for name in batch.column(0).to_pylist():
                with storage.open_input_stream(f"{base}/{name}") as file:
                    contents.append(file.read())
                names.append(name)
                size += len(contents[-1])
                if size >= BYTES_PER_BATCH or len(names) >= FILES_PER_TASK:
                    yield take()
                    names, contents, size = [], [], 0
        yield take()

    count, size = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = 1 + max(count // FILES_PER_TASK, size // BYTES_PER_TASK)
    return files.select("source_file").repartition(tasks).mapInArrow(read, "source_file string, content binary")
