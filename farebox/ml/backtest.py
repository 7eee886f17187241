"""Testing a model as it is used: on weeks that come after those it has seen."""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.ml.models import fit_pipeline, regression_metrics, score
from farebox.operators.identity import COPY, TRIP_ID
from farebox.schemas import PICKUP
from farebox.session import reliable_checkpoint

WEEK = "week_start"


def monday(ts: str = PICKUP):
    """The Monday of a wall-clock time's week."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))


def weeks_to_test(counts: dict[date, int], least_share: float = 0.1) -> dict[date, int]:
    """The weeks with at least ``least_share`` of all rows before them, each with the number of those rows."""
    earlier, found = 0, {}
    for week in sorted(counts):
        if earlier >= least_share * sum(counts.values()):
            found[week] = earlier
        earlier += counts[week]
    return found


def backtest_weeks(rows: DataFrame, estimator, least_share: float = 0.1, parallelism: int = 4) -> DataFrame:
    """One row per tested week: ``week_start``, ``train_rows``, ``test_rows``, ``rmse``, ``mae``.

    ``rows`` are model rows with their ``trip_id`` and pickup time. Each week is
    predicted by ``estimator`` fitted, scaling and encoding included, on the
    rows of all earlier weeks. The rows are stored once; up to ``parallelism``
    fits run at a time, since the many short steps of one leave executors idle.
    """
    spark = rows.sparkSession
    stored = reliable_checkpoint(rows.withColumn(WEEK, monday()).drop(PICKUP, TRIP_ID, COPY))
    counts = {r[WEEK]: r["count"] for r in stored.groupBy(WEEK).count().collect()}

    def test(week: date, earlier: int) -> tuple:
        model, _ = fit_pipeline(stored.where(F.col(WEEK) < F.lit(week)).drop(WEEK), estimator.copy())
        found = regression_metrics(score(model, stored.where(F.col(WEEK) == F.lit(week)))).first()
        return week, earlier, found["rows"], found["rmse"], found["mae"]

    with ThreadPool(parallelism) as pool:
        tested = pool.starmap(inheritable_thread_target(spark)(test), weeks_to_test(counts, least_share).items())
    return spark.createDataFrame(tested, f"{WEEK} date, train_rows long, test_rows long, rmse double, mae double")
