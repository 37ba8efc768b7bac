"""JSON array documents to one row per element, with the union of element fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _struct_ddl(variant_schema: str) -> str:
    if not variant_schema.startswith("OBJECT<"):
        raise ValueError(f"array elements are not JSON objects: {variant_schema}")
    return "struct<" + variant_schema[len("OBJECT<"):-1] + ">"


def json_array_elements(docs: DataFrame, text: str = "text", keep=("path",),
                        schema: str | None = None, order=None) -> DataFrame:
    """One row per element of the JSON array in each document's ``text``.

    The element schema is the union of all element fields, inferred by Spark's
    ``schema_of_variant_agg`` over the parsed documents unless ``schema`` gives it as a
    struct DDL. Only that schema string comes back to the Spark driver. A field an
    element lacks is NULL; strings stay as written. ``pos`` is the element's index in
    its array. A document that is not a JSON array adds no rows. ``order`` lists fields to put first; others follow alphabetically.
    """
    elements = docs.select(
        *keep,
        F.posexplode(F.expr(f"try_cast(try_parse_json({text}) as array<variant>)")).alias("pos", "elem"),
    )
    if schema is None:
        inferred = elements.agg(F.expr("schema_of_variant_agg(elem)")).first()[0]
        if inferred is None or inferred == "VOID":
            # no elements at all: the requested fields, all NULL, and no rows
            return elements.select(*keep, "pos", *[F.lit(None).cast("string").alias(f) for f in order or []])
        schema = _struct_ddl(inferred)
    rows = elements.select(*keep, "pos", F.expr(f"cast(elem as {schema})").alias("r"))
    fields = rows.schema["r"].dataType.fieldNames()
    first = [f for f in (order or []) if f in fields]
    rest = sorted(f for f in fields if f not in first)
    return rows.select(*keep, "pos", *[F.col("r").getField(f).alias(f) for f in first + rest])


def read_json_documents(spark: SparkSession, paths) -> DataFrame:
    """JSON files as (path, text) documents, one row per file."""
    df = spark.read.text(paths, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
