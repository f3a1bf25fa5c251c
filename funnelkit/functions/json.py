"""JSON document helpers built on Spark's Variant type.

A document is parsed once with ``try_parse_json``; fields are then read from the
binary Variant, which is cheaper than re-parsing text per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def parse(text: Column) -> Column:
    """Variant of a JSON text, null when the text is not valid JSON."""
    return F.try_parse_json(text)


def starts_as_object(text: Column) -> Column:
    """True when the first non-blank character of ``text`` opens an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def is_object_text(text: Column, variant: Column) -> Column:
    """True when ``text`` parsed (as ``variant``) into a JSON object."""
    return F.coalesce(variant.isNotNull() & starts_as_object(text), F.lit(False))


def kind(value: Column) -> Column:
    """Coarse JSON kind of a Variant value: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema.startswith("OBJECT"), F.lit("OBJECT"))
        .when(schema.startswith("ARRAY"), F.lit("ARRAY"))
        .when(schema == "STRING", F.lit("STRING"))
        .when(schema == "BOOLEAN", F.lit("BOOLEAN"))
        .when(schema == "VOID", F.lit("NULL"))
        .when(F.regexp_extract(schema, r"^([A-Z]+)", 1).isin(list(_NUMBER_TYPES)), F.lit("NUMBER"))
        .otherwise(F.lit("OTHER"))
    )


def field(variant: Column, path: str) -> Column:
    """The Variant at a JSON path such as ``$.payload.uri``; null when absent."""
    return F.try_variant_get(variant, path, "variant")


def text_of(variant: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, other scalars printed, JSON null as null."""
    return F.try_variant_get(variant, path, "string")


def string_of(variant: Column, path: str) -> Column:
    """The value at ``path`` only when it is a JSON string, else null."""
    value = field(variant, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number_of(variant: Column, path: str) -> Column:
    """The value at ``path`` as a double only when it is a JSON number, else null."""
    value = field(variant, path)
    return F.when(kind(value) == "NUMBER", F.try_variant_get(value, "$", "double"))


def non_empty(col: Column) -> Column:
    """``col`` with empty text turned into null, like Python's truthiness test on strings."""
    return F.nullif(col, F.lit(""))


def with_parsed(df, text_col: str, out_col: str = "v"):
    """``df`` plus the Variant of ``text_col`` as ``out_col``, parsed exactly once per row.

    The Variant is produced by a generator, so later filters on it (such as the object
    check) are not inlined below the parse and the text is not parsed a second time.
    """
    keep = [c for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(parse(F.col(text_col)).alias(out_col)))))
