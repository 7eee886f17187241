"""File tables that are replaced without deleting anything.

A table folder holds versions: every write goes to a fresh sub-folder named
``version=<UTC time>-<random>`` and readers take the newest. Replacing a table
therefore never removes files that earlier runs wrote (old versions can be
expired by the storage's own lifecycle rules), and a half-finished write never
hides the previous version. Output that must be written exactly once per batch
or run (stream micro-batches, scoring runs) goes to a folder named by that
batch or run and is skipped when an earlier attempt already committed it.
"""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_KEY = "version"


def new_version_path(root: str, key: str = VERSION_KEY) -> str:
    """A fresh, sortable ``key=<UTC time>-<random>`` folder under ``root``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/{key}={stamp}-{uuid.uuid4().hex[:8]}"


def write_table_version(df: DataFrame, root: str, partitions: int | None = None,
                        partition_by: list[str] | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version of the table at ``root``; returns its folder and rows.

    The row count is observed while the rows are written, so checking the
    write needs no second computation of ``df``. ``partitions`` spreads the
    rows over that many files with a round-robin shuffle; left unset, each
    upstream partition is written as it is.
    """
    target = new_version_path(root)
    observation = Observation("written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if partitions:
        observed = observed.repartition(partitions)
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target, int(observation.get["rows"])


def latest_version(spark: SparkSession, root: str, key: str = VERSION_KEY,
                   inside: str | None = None) -> str | None:
    """Folder of the newest committed ``key=...`` version under ``root``, or None.

    ``inside`` names a sub-folder every version holds (for versions that hold
    several outputs). Only the ``_SUCCESS`` markers of finished writes are
    listed, one per version, so the lookup costs the same however large the
    versions are; unfinished writes have no marker and are never chosen.
    """
    suffix = f"/{inside}" if inside else ""
    markers = list_paths(spark, f"{root.rstrip('/')}/{key}=*{suffix}/_SUCCESS")
    pattern = re.compile(re.escape(key) + r"=([^/]+)" + re.escape(suffix) + r"/_SUCCESS$")
    found = [m.group(1) for m in (pattern.search(p) for p in markers) if m]
    return f"{root.rstrip('/')}/{key}={max(found)}" if found else None


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, resolved by Spark's file system as a read of them would be
    (a listing, nothing is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path)
    return [str(st.getPath().toString()) for st in statuses] if statuses else []


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files under ``path`` as they are now: ``path`` to read one, ``file`` as its rows name it, ``size``
    and ``modified``. Only the listing is read."""
    return spark.read.format("binaryFile").load(path).select(
        "path", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"))


def files_key(spark: SparkSession, path: str) -> str:
    """A short name for the data files under ``path`` as they are now; another file, size or
    time gives another name."""
    count, *sums = data_files(spark, path).agg(F.count(F.lit(1)), *(
        F.bit_xor(F.xxhash64(F.lit(k), "path", "size", "modified")) for k in range(2))).first()
    return "-".join([str(count), *(f"{(x or 0) % 2**64:016x}" for x in sums)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, folder or glob) names something that exists."""
    return bool(list_paths(spark, path))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, file_format: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it there.

    Returns True when this call wrote the rows. A replayed stream batch or a
    rerun of the same scoring run therefore adds nothing twice.
    """
    if is_committed(df.sparkSession, path):
        return False
    df.write.mode("append").format(file_format).save(path)
    return True


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file, whole or not at all, unless ``path`` exists; of several writers one succeeds.

    The text goes to a hidden file first, which then takes the name. That step must fail where the name is
    taken, as it does on HDFS and local disks.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft = hadoop.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    try:
        if fs.getUri().getScheme() == "file":  # a local rename would replace the file
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            return True
        return fs.rename(draft, target)
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)
