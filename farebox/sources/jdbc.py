"""Relational tables through JDBC: replacing a table, parallel range reads and
reads of a subquery the database runs.

Writes go out from a fixed number of partitions (one connection each) in
batched inserts. Reads split a numeric column's range into parallel
partitions; the first range also takes the rows where that column is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_URL_SETTING = "spark.farebox.jdbc.url"
# An in-memory database inside the driver's JVM: usable in local mode only,
# where every executor thread shares that JVM.
EMBEDDED_URL = "jdbc:derby:memory:farebox;create=true"


# Column holding, two bits per floating column, which values were NaN (1),
# +Infinity (2) or -Infinity (3) in databases whose DOUBLE cannot store them.
SPECIALS_COLUMN = "float_specials"


def stores_special_doubles(url: str) -> bool:
    """Whether the database keeps NaN and infinities in DOUBLE columns (Derby does not)."""
    return not url.startswith("jdbc:derby:")


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def encode_special_doubles(df: DataFrame) -> DataFrame:
    """NaN and infinities become NULL, remembered in ``SPECIALS_COLUMN``."""
    columns = _float_columns(df)
    if not columns:
        return df
    code = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        x = F.col(c)
        kind = (F.when(F.isnan(x), 1).when(x == float("inf"), 2)
                .when(x == float("-inf"), 3).otherwise(0)).cast("long")
        code = code + F.shiftleft(kind, 2 * i)
    cleaned = [F.when(F.isnan(F.col(c)) | F.col(c).isin(float("inf"), float("-inf")), None)
               .otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    return df.select(*cleaned, code.alias(SPECIALS_COLUMN))


def decode_special_doubles(df: DataFrame) -> DataFrame:
    """Restore the values ``encode_special_doubles`` set aside, and drop its column."""
    if SPECIALS_COLUMN not in df.columns:
        return df
    columns = [c for c in _float_columns(df) if c != SPECIALS_COLUMN]
    code = F.col(SPECIALS_COLUMN)

    def restored(i: int, c: str) -> Column:
        kind = F.shiftright(code, 2 * i).bitwiseAND(3)
        return (F.when(kind == 1, F.lit(float("nan"))).when(kind == 2, F.lit(float("inf")))
                .when(kind == 3, F.lit(float("-inf"))).otherwise(F.col(c)).alias(c))
    position = {c: i for i, c in enumerate(columns)}
    return df.select(*[restored(position[c], c) if c in position else F.col(c)
                       for c in df.columns if c != SPECIALS_COLUMN])


def jdbc_url(spark: SparkSession) -> str:
    """The database URL set in the session; in local mode, else the embedded in-memory database."""
    url = spark.conf.get(DEFAULT_URL_SETTING, None)
    if not url and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {DEFAULT_URL_SETTING}: executors cannot reach a database inside the driver")
    return url or EMBEDDED_URL


def overwrite_jdbc_table(df: DataFrame, url: str, table: str, partitions: int = 20,
                         batchsize: int = 100_000, properties: dict | None = None) -> None:
    """Replace ``table`` with the rows of ``df`` in one overwrite.

    ``partitions`` bounds the number of concurrent connections; each sends
    inserts in batches of ``batchsize`` rows. For databases that cannot store
    NaN or infinities, those values travel as NULL plus ``SPECIALS_COLUMN``.
    """
    if not stores_special_doubles(url):
        df = encode_special_doubles(df)
    (df.repartition(partitions).write.format("jdbc")
     .options(url=url, dbtable=table, batchsize=str(batchsize), **(properties or {}))
     .mode("overwrite").save())


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 8, fetchsize: int = 10_000,
                    properties: dict | None = None) -> DataFrame:
    """Read a whole table, in parallel ranges of ``partition_column`` when given.

    The range bounds come from one ``min``/``max`` query the database answers.
    Timestamps without zone are read as such; NaN and infinities set aside
    for databases that cannot store them are restored.
    """
    options = {"url": url, "fetchsize": str(fetchsize), "preferTimestampNTZ": "true",
               **(properties or {})}
    reader = spark.read.format("jdbc").options(**options)
    if partition_column is None:
        return decode_special_doubles(reader.option("dbtable", table).load())
    lo, hi = read_jdbc_query(
        spark, url, f'SELECT MIN("{partition_column}") AS "lo", MAX("{partition_column}") AS "hi" FROM {table}',
        properties).first()
    if lo is None:
        return decode_special_doubles(reader.option("dbtable", table).load())
    return decode_special_doubles(
        reader.option("dbtable", table).option("partitionColumn", f'"{partition_column}"')
        .option("lowerBound", str(lo)).option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions)).load())


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict | None = None) -> DataFrame:
    """The result of a query the database runs (filters and aggregates stay in the database)."""
    return (spark.read.format("jdbc")
            .options(url=url, query=query, preferTimestampNTZ="true", **(properties or {}))
            .load())
