"""Jobs around the saved model, the prediction log and the landed trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from farebox.ml.features import model_rows
from farebox.plans import cleaning_jobs
from farebox.session import table_path
from farebox.sources.landing import land_trip_files, read_landed_trips

from conftest import duck, rows


def test_files_land_once_and_unchanged(spark, small_dir, tmp_path):
    delivered = table_path(small_dir, "trip_records")
    raw = cleaning_jobs.bronze(spark, small_dir)
    assert land_trip_files(spark, delivered, str(tmp_path)) == raw.count()
    assert land_trip_files(spark, delivered, str(tmp_path)) == 0
    landed = read_landed_trips(spark, str(tmp_path)).drop("pickup_date")
    assert landed.exceptAll(raw).isEmpty() and raw.exceptAll(landed).isEmpty()
    got = rows(cleaning_jobs.bronze_landing(spark, small_dir).orderBy(F.col("pickup_date")))
    assert got == duck(small_dir).sql(cleaning_jobs.BRONZE_LANDING_SQL + " ORDER BY 1 NULLS FIRST").fetchall()
