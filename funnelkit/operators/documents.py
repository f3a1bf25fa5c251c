"""Validity checks that split landed documents into usable ones and a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import json as J

GOOD = "good"
QUARANTINED = "quarantined"


def object_document(body: Column) -> Column:
    """True when ``body`` is a JSON object."""
    return J.is_object_text(body, J.parse(body))


def array_of_objects(variant: Column) -> Column:
    """True when ``variant`` is a JSON array whose elements are all objects (empty counts)."""
    elements = F.try_variant_get(variant, "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.coalesce(elements.isNotNull() & all_objects, F.lit(False))


def array_of_objects_document(body: Column) -> Column:
    """True when ``body`` is a JSON array of objects."""
    return array_of_objects(J.parse(body))


def split_status(docs: DataFrame, dataset: str, is_good: Column) -> DataFrame:
    """(dataset, source_file, status) for every document, 'good' or 'quarantined'."""
    return docs.select(
        F.lit(dataset).alias("dataset"),
        F.col("source_file"),
        F.when(is_good, F.lit(GOOD)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )


def checked_documents(docs: DataFrame, dataset: str, is_good: Column) -> DataFrame:
    """(dataset, source_file, status, body): every document's status, the body kept only when quarantined.

    Status and quarantine come from one pass over the documents; both columns use the
    same check, which Spark evaluates once per row.
    """
    good = F.coalesce(is_good, F.lit(False))
    return docs.select(
        F.lit(dataset).alias("dataset"),
        F.col("source_file"),
        F.when(good, F.lit(GOOD)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.when(good, F.lit(None).cast("string")).otherwise(F.col("body")).alias("body"),
    )


def quarantine_rows(docs: DataFrame, dataset: str, is_good: Column) -> DataFrame:
    """(dataset, source_file, body) of the documents that fail ``is_good``, ready to write aside.

    A filter over the documents themselves: no join back to the bodies, so the whole
    document table is never shuffled to recover the few unreadable ones.
    """
    return docs.filter(~F.coalesce(is_good, F.lit(False))).select(
        F.lit(dataset).alias("dataset"), F.col("source_file"), F.col("body")
    )
