import math
import os
import tempfile
from datetime import datetime, timezone

import pytest

from funnelkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="funnelkit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="funnelkit-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    from funnelkit.session import new_work_dir

    return new_work_dir(spark, "test")


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def _exact(value):
    """The value without floats, used to order rows before a tolerant comparison."""
    if isinstance(value, float):
        return None
    if isinstance(value, tuple):
        return tuple(_exact(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in (_exact(x) for x in row)) + tuple(
        (v is None, round(v, 3) if isinstance(v, float) else 0) for v in row)


class Rows(list):
    """Sorted, normalised rows that compare floats with a relative tolerance of 1e-9."""

    def __eq__(self, other):
        other = other if isinstance(other, Rows) else rows_of(other)
        return len(self) == len(other) and all(_close(a, b) for a, b in zip(self, other))

    __hash__ = None


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Rows(sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key))
