import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from funnelkit.sources.drift import common_type, read_drifting_parquet
from tests.conftest import rows_of


def _write(path, columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), str(path))


def test_common_type_widens_or_falls_back_to_text():
    assert common_type([T.IntegerType(), T.IntegerType()]) == T.IntegerType()
    assert common_type([T.IntegerType(), T.LongType()]) == T.LongType()
    assert common_type([T.LongType(), T.DoubleType()]) == T.DoubleType()
    assert common_type([T.IntegerType(), T.StringType()]) == T.StringType()
    assert common_type([T.StringType(), T.ArrayType(T.StringType())]) == T.StringType()


def test_added_columns_merge(spark, tmp_path):
    _write(tmp_path / "run=1" / "a.parquet", {"id": pa.array([1, 2], pa.int64())})
    _write(tmp_path / "run=2" / "b.parquet", {"id": pa.array([3], pa.int64()), "note": pa.array(["x"])})
    got = read_drifting_parquet(spark, str(tmp_path), "drift_added")
    assert rows_of(got.select("id", "note", "run")) == [(1, None, 1), (2, None, 1), (3, "x", 2)]
    assert rows_of(spark.sql("SELECT count(*) FROM drift_added")) == [(3,)]


def test_conflicting_types_are_unified(spark, tmp_path):
    # Run 1 stored an all-null column with a placeholder type, run 3 wrote ids as text,
    # and run 4 holds two files that disagree inside one folder.
    _write(tmp_path / "run=1" / "a.parquet", {"id": pa.array([1, 2], pa.int64()), "note": pa.array([None, None], pa.null())})
    _write(tmp_path / "run=2" / "b.parquet",
           {"id": pa.array([3], pa.int64()), "note": pa.array(["x"]), "amount": pa.array([1.5])})
    _write(tmp_path / "run=3" / "c.parquet", {"id": pa.array(["4"]), "note": pa.array(["y"])})
    _write(tmp_path / "run=4" / "d.parquet", {"id": pa.array(["5"]), "amount": pa.array([2], pa.int32())})
    _write(tmp_path / "run=4" / "e.parquet", {"id": pa.array(["6"]), "amount": pa.array([2.25])})
    got = read_drifting_parquet(spark, str(tmp_path))
    types = {f.name: f.dataType for f in got.schema.fields}
    assert types["id"] == T.StringType()
    assert types["note"] == T.StringType()
    assert types["amount"] == T.DoubleType()
    assert rows_of(got.select("id", "note", "amount", "run")) == [
        ("1", None, None, 1), ("2", None, None, 1), ("3", "x", 1.5, 2), ("4", "y", None, 3),
        ("5", None, 2.0, 4), ("6", None, 2.25, 4),
    ]


def test_declared_columns_hold_whatever_the_parts_store(spark, tmp_path):
    _write(tmp_path / "a.parquet", {"id": pa.array(["1"]), "name": pa.array([None], pa.int32()), "owner": pa.array([None], pa.int32())})
    _write(tmp_path / "b.parquet", {"id": pa.array(["2", "3"]), "name": pa.array(["007", ""]), "extra": pa.array([1, 2])})
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "owner")])
    got = read_drifting_parquet(spark, str(tmp_path), "drift_declared", schema)
    assert got.schema == schema
    assert rows_of(spark.table("drift_declared")) == [("1", None, None), ("2", "007", None), ("3", "", None)]
    assert read_drifting_parquet(spark, str(tmp_path / "missing"), schema=schema).count() == 0
