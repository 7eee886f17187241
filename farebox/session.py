"""Session helpers and the shared work folder.

The library never invents storage locations on its own: jobs that write a
table or a model either take an explicit path or place their output under the
folder the cluster names in ``spark.checkpoint.dir``, which is shared by all
executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # The cleaning filters inline the duration expression into every predicate,
    # so a stage's generated method can pass the JVM's 8,000-byte JIT limit and
    # would then run interpreted (about three times slower). Takes effect only
    # when the session starts the JVMs.
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


def build_session(app_name: str = "farebox", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    In local mode, where every executor is a thread of this process, an unset
    folder is replaced by a fresh temporary one. On a cluster it must be set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def data_dir(spark: SparkSession) -> str:
    """Where tables, models and logs are kept for later applications.

    The session setting ``spark.farebox.data.dir``; unset, the configured
    checkpoint folder itself, without the sub-folder Spark adds per application.
    """
    root = spark.conf.get("spark.farebox.data.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or checkpoint_dir(spark).rsplit("/", 1)[0]).rstrip("/")


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder under ``data_dir``, specific to one input folder.

    Input folders are treated as immutable, so outputs derived from them (the
    silver table, fitted models, prediction logs) are keyed by the folder path.
    """
    return "/".join([data_dir(spark), "farebox", folder_key(tables_dir), *parts])


def folder_key(tables_dir: str) -> str:
    """A short name for an input folder, the same in every application."""
    path = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and return it read back, cutting its lineage.

    The rows are computed once (an RDD checkpoint would compute them a second
    time to write them) and stored columnar and compressed. Later passes read
    the written rows, so recomputation after a lost executor cannot change them.
    """
    from farebox.sources.tables import new_version_path

    spark = df.sparkSession
    path = new_version_path(f"{checkpoint_dir(spark)}/farebox-frames")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
