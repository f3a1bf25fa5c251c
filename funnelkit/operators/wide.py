"""Wide tables whose columns are the keys that the data turns out to have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_COLUMNS = 5000


def widened(rows: DataFrame, values: str, most_columns: int = MOST_COLUMNS) -> DataFrame:
    """``rows`` with the map column ``values`` replaced by one text column for each key found in any row.

    Keys compare exactly, so the session must compare names exactly too where keys differ only in
    case (see ``session.exact_names``). A key named like another column of ``rows`` gives way to it. A row
    without a key has null there; text stays as it is, and nested values are JSON text. The rows
    are read twice: for the keys, then for the values. More than ``most_columns`` keys are an
    error, since such keys are data and belong into rows.
    """
    kept = [c for c in rows.columns if c != values]
    found = rows.select(F.explode(F.map_keys(values)).alias("key")).distinct().limit(most_columns + 1).collect()
    if len(found) > most_columns:
        raise ValueError(f"more than {most_columns} different keys")
    names = sorted({r.key for r in found} - set(kept))
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    return rows.select(*map(quoted, kept), *[F.element_at(values, F.lit(n)).alias(n) for n in names])


def column_fill(table: DataFrame) -> DataFrame:
    """(column_name, table_rows, filled): how many rows of ``table`` have a value in each column."""
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count("`" + c.replace("`", "``") + "`").alias("filled")) for c in table.columns])
    return table.agg(F.count("*").alias("table_rows"), counts.alias("counts")).select(
        "table_rows", F.inline("counts")).select("column_name", "table_rows", "filled")
