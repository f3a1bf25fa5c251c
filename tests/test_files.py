"""Exact files on shared storage. All documents are made up for the tests."""

from pyspark.sql import functions as F

from funnelkit.plans.booking_jobs import run_spend_pull
from funnelkit.sources.files import list_files, storage_uri, write_files
from funnelkit.sources.raw_files import scan_raw_json
from tests.conftest import utc

FILES = "source_file string, body string"


def _bytes(spark, root):
    """Every file below ``root`` as Spark reads its bytes."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path", "content").collect()
    return {r.path.split(root.split("://")[-1] + "/")[1]: bytes(r.content) for r in found}


def test_files_hold_exactly_their_bodies(spark, scratch):
    rows = [("a/dt=1/x.json", ' {"k": "ü€"}\r\n'), ("a/dt=1/y.json", "no line end"), ("b/z.txt", "\n\n"), ("a/empty.json", ""), ("null.json", None)]
    report = write_files(spark.createDataFrame(rows, FILES), scratch)
    assert report.filter("error is null").count() == 5
    assert _bytes(spark, scratch) == {name: body.encode() for name, body in rows if body}
    listed = {r.source_file: r.length for r in list_files(spark, scratch).collect()}
    assert listed == {name: len((body or "").encode()) for name, body in rows}
    assert {tuple(r) for r in scan_raw_json(spark, scratch).collect()} == {(n, b or "") for n, b in rows if n.endswith(".json")}


def test_many_small_files_share_a_task(spark, scratch):
    rows = [(f"dt={i % 3}/_part=1/file {i}.json", f'{{"n": {i}}}\n') for i in range(300)]
    hidden = [("_temporary/x.json", "1"), (".x.json", "2")]
    write_files(spark.createDataFrame(rows + hidden, FILES), scratch)
    found = scan_raw_json(spark, scratch)
    assert found.rdd.getNumPartitions() == 1
    assert {tuple(r) for r in found.collect()} == set(rows)
    assert scan_raw_json(spark, scratch, "file {1,2}.json").count() == 2


def test_a_file_that_cannot_be_written_leaves_the_others(spark, scratch):
    write_files(spark.createDataFrame([("raw/a", "a file in the way")], FILES), scratch)
    report = write_files(spark.createDataFrame([("raw/a/x.json", "1"), ("raw/b/x.json", "2"), ("../x.json", "3")], FILES), scratch)
    assert {r.source_file: r.error is None for r in report.collect()} == {"raw/a/x.json": False, "raw/b/x.json": True, "../x.json": False}
    assert _bytes(spark, scratch) == {"raw/a": b"a file in the way", "raw/b/x.json": b"2"}


def test_folders_without_files(spark, scratch):
    assert list_files(spark, f"{scratch}/missing").count() == 0
    assert scan_raw_json(spark, f"{scratch}/missing").count() == 0
    assert storage_uri(spark, "/shared/x") == "file:///shared/x"


def test_spend_pull_states_and_a_blocked_day(spark, scratch):
    landed = spark.createDataFrame([("raw/ad_spend/dt=2025-03-01/spend_data_2025-03-01.json",)], "source_file string")
    index = spark.createDataFrame([(utc(2025, 3, 8), '{"files": ["spend_data_2025-03-01.json"]}'), (utc(2025, 3, 9),
                                   '["spend_data_2025-03-01.json", "spend_data_2025-03-02.json", "spend_data_2025-03-03.json", 7]')],
                                  "fetched_at timestamp, body string")
    published = spark.createDataFrame([(f"spend_data_2025-03-0{d}.json", f"[{d}]") for d in range(1, 5)], "file_name string, body string")
    write_files(spark.createDataFrame([("raw/ad_spend/dt=2025-03-02", "in the way")], FILES), f"{scratch}/landing")
    plan = run_spend_pull(spark, landed, index, f"{scratch}/landing", f"{scratch}/report", "2025-03-01", "2025-03-04", published)
    assert {r.day.day: r.status for r in plan.collect()} == {
        1: "already_ingested", 2: "ingested", 3: "ingested", 4: "not_yet_available"}
    assert _bytes(spark, f"{scratch}/landing").keys() == {"raw/ad_spend/dt=2025-03-02", "raw/ad_spend/dt=2025-03-03/spend_data_2025-03-03.json"}
    failed = spark.read.parquet(f"{scratch}/report/failed").select(F.regexp_extract("source_file", r"dt=([\d-]+)", 1)).collect()
    assert [r[0] for r in failed] == ["2025-03-02"]
