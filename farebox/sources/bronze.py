"""Raw trip files: reading with the declared schema and checking files against it."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import BRONZE_SCHEMA
from farebox.sources.tables import data_files

# Spark's name for the error that files give one column different types.
TYPES_DIFFER = "CANNOT_MERGE_SCHEMAS"


def read_bronze(spark: SparkSession, path: str,
                schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """Raw trips from Parquet, read with the declared schema (no inference).

    Column pruning and pushed filters reach the scan through the plans built
    on top of this frame.
    """
    return spark.read.schema(schema).parquet(path)


def read_file_schemas(spark: SparkSession, path: str) -> list[tuple[list[str], T.StructType]]:
    """The trip files under ``path`` in groups that can be read together, each with its columns.

    Spark tasks read the footers, never the data. Files that give one column
    different types cannot share a schema: such a group is halved until its
    files agree. Files are taken by path, and deliveries change type at some
    date, so few groups are tried however many files there are.
    """
    def agreeing(files: list[str]) -> list[tuple[list[str], T.StructType]]:
        try:
            return [(files, spark.read.option("mergeSchema", "true").parquet(*files).schema)]
        except (PySparkException, Py4JJavaError) as error:
            if len(files) == 1 or TYPES_DIFFER not in str(error):
                raise
        middle = len(files) // 2
        return agreeing(files[:middle]) + agreeing(files[middle:])

    files = sorted(r.path for r in data_files(spark, path).select("path").collect())
    return agreeing(files) if files else []


def type_conflicts(spark: SparkSession, groups: list[tuple[list[str], T.StructType]],
                   declared: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """Each file and column whose type is not the declared one: ``file``, ``column``, ``expected_type``, ``found_type``."""
    expected = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = [(file, f.name, expected[f.name], f.dataType.simpleString()) for files, schema in groups for f in schema
            if f.name in expected and f.dataType.simpleString() != expected[f.name] for file in files]
    return spark.createDataFrame(rows, "file string, column string, expected_type string, found_type string")


def schema_report(*found: T.StructType, declared: T.StructType = BRONZE_SCHEMA,
                  spark: SparkSession | None = None) -> DataFrame:
    """Compare the schemas of files with the declared one, column by column.

    One row per name in either schema: ``column``, ``expected_type``,
    ``found_type`` and ``status`` ('ok', 'missing', 'extra' or 'type').
    Names match exactly, case included. Where files disagree, ``found_type``
    names every type, joined by '|'. Schemas are metadata, so the report is a
    tiny local frame.
    """
    spark = spark or SparkSession.active()
    expected = {f.name: f.dataType.simpleString() for f in declared.fields}
    types: dict[str, set[str]] = {}
    for f in (f for schema in found for f in schema.fields):
        types.setdefault(f.name, set()).add(f.dataType.simpleString())
    actual = {name: "|".join(sorted(kinds)) for name, kinds in types.items()}
    names = list(expected) + [n for n in actual if n not in expected]
    rows = []
    for name in names:
        e, a = expected.get(name), actual.get(name)
        status = ("missing" if a is None else "extra" if e is None
                  else "ok" if a == e else "type")
        rows.append((name, e, a, status))
    schema = "column string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema).select(
        F.col("column"), "expected_type", "found_type", "status")
