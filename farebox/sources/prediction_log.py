"""The prediction log that several scoring runs write to at the same time.

A run first stores its predictions, then claims them: claims are small files
with consecutive numbers, and of two runs that want one number only one gets
it. A claim also reserves the ids for its rows. Where several claims name a
request, the earliest has it, so each run knows from the claims before its own
what is left to log, without waiting for anyone. The rows go to a fresh folder,
which one more small file adds to the log. A run that breaks off and starts
again goes on from its claim; whatever an attempt left unfinished is in no
file, so no reader sees it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import PREDICTION_LOG_SCHEMA
from farebox.sources.requests import numbered, placed
from farebox.sources.tables import new_version_path, path_exists, publish

CLAIM_SCHEMA = "number long, run string, stored string, first_id long, next_id long"
ENTRY_SCHEMA = "run string, folder string"


def _small_files(spark: SparkSession, folder: str, schema: str) -> list[Row]:
    """The contents of the log's small files: one row per scoring run."""
    return spark.read.schema(schema).json(folder).collect() if path_exists(spark, f"{folder}/*") else []


def _claim(spark: SparkSession, root: str, run: str, predictions: DataFrame, existing: DataFrame) -> list[Row]:
    """All claims up to that of ``run``, which is made if there is none."""
    stored = None
    while True:
        # One listing decides on both number and ids: a claim made since then has the number, and this one fails.
        claims = sorted(_small_files(spark, f"{root}/claims", CLAIM_SCHEMA))
        mine = next((k for k, claim in enumerate(claims) if claim.run == run), None)
        if mine is not None:
            return claims[:mine + 1]
        if stored is None:
            stored = new_version_path(f"{root}/stored")
            placed(predictions).write.parquet(stored)
            rows = spark.read.parquet(stored).groupBy("_part").agg((F.max("_place") + 1).alias("n")).agg(F.sum("n")).first()[0]
            free = (existing.agg(F.max("id")).first()[0] or 0) + 1
        first = max([free, *(claim.next_id for claim in claims)])
        number = claims[-1].number + 1 if claims else 1
        publish(spark, f"{root}/claims/{number:012d}.json", json.dumps(
            {"number": number, "run": run, "stored": stored, "first_id": first, "next_id": first + (rows or 0)}))


def append_predictions(predictions: DataFrame, existing: DataFrame, root: str, run: str) -> bool:
    """Log the predictions of a scoring run, each request once; returns False when the run has logged before.

    ``predictions`` has ``request_id`` and the log's columns but ``id``; ``existing`` is an
    older log that this one continues. Ids lie above all earlier ones; requests that
    another run has leave gaps. Runs may work at the same time under different names.
    """
    spark = predictions.sparkSession
    if path_exists(spark, f"{root}/entries/{run}.json"):
        return False
    *earlier, mine = _claim(spark, root, run, predictions, existing)
    left = spark.read.parquet(mine.stored)
    if earlier:
        left = left.join(spark.read.parquet(*(claim.stored for claim in earlier)).select("request_id"), "request_id", "left_anti")
    if "request_id" in existing.columns:
        left = left.join(existing.where("request_id IS NOT NULL").select("request_id"), "request_id", "left_anti")
    folder = new_version_path(f"{root}/logged")
    numbered(left, mine.first_id).write.parquet(folder)
    return publish(spark, f"{root}/entries/{run}.json", json.dumps({"run": run, "folder": folder}))


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """What scoring runs have logged at ``root``, with ``request_id``; runs still at work are not seen."""
    folders = [entry.folder for entry in _small_files(spark, f"{root}/entries", ENTRY_SCHEMA)]
    if not folders:
        return spark.createDataFrame([], PREDICTION_LOG_SCHEMA).withColumn("request_id", F.lit(None).cast("long"))
    return spark.read.parquet(*folders)
