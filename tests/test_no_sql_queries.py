"""Queries without a SQL statement, checked by brute force, round trips or accuracy."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.ml import features as feat
from farebox.ml import models
from farebox.plans import cleaning_jobs, profile_jobs, request_jobs
from farebox.schemas import BRONZE_SCHEMA
from farebox.sources.bronze import schema_report
from farebox.sources.prediction_log import read_appended

from conftest import duck, rows


def test_trip_sample_is_a_sub_multiset_of_the_right_size(spark, medium_dir):
    silver = Counter(rows(cleaning_jobs.exact_silver(spark, medium_dir)))
    sample = Counter(rows(cleaning_jobs.trip_sample(spark, medium_dir)))
    n = sum(silver.values())
    assert not sample - silver
    assert abs(sum(sample.values()) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_schema_report_names_each_difference(spark, small_dir):
    assert {r[3] for r in rows(cleaning_jobs.bronze_schema_report(spark, small_dir))} == {"ok"}
    fields = [f for f in BRONZE_SCHEMA.fields if f.name != "extra"]
    fields = [T.StructField(f.name, T.StringType()) if f.name == "VendorID" else f for f in fields]
    found = T.StructType([*fields, T.StructField("airport_fee", T.DoubleType())])
    got = {r[0]: r[1:] for r in rows(schema_report(found, spark=spark))}
    assert got["extra"] == ("double", None, "missing")
    assert got["VendorID"] == ("int", "string", "type")
    assert got["airport_fee"] == (None, "double", "extra")
    assert got["Airport_fee"][2] == "ok"


@pytest.mark.parametrize("job,sql_rows,columns", [
    (profile_jobs.complete_column_summary, cleaning_jobs.COMPLETE_TRIPS_SQL, None),
    (profile_jobs.silver_column_summary, cleaning_jobs.SILVER_EXACT_SQL,
     profile_jobs.SILVER_NUMERIC_COLUMNS),
    (profile_jobs.raw_duration_summary, cleaning_jobs.TIMED_TRIPS_SQL, ["trip_duration"]),
], ids=["complete", "silver", "raw_duration"])
def test_summaries_against_brute_force(spark, small_dir, job, sql_rows, columns):
    got = {r[0]: r for r in rows(job(spark, small_dir))}
    con = duck(small_dir)
    for column in columns or [c for c in got]:
        values = [v for (v,) in con.sql(
            f"SELECT CAST({column} AS DOUBLE) FROM ({sql_rows}) t WHERE {column} IS NOT NULL"
        ).fetchall()]
        row = got[column]
        assert row[1] == len(values)
        finite = [v for v in values if not math.isnan(v)]
        if len(finite) == len(values) and values:
            mean = sum(values) / len(values)
            assert abs(row[2] - mean) <= 1e-9 * max(1.0, abs(mean))
            assert row[4] == min(values) and row[8] == max(values)
            ordered = sorted(values)
            n = len(ordered)
            for idx, p in ((5, 0.25), (6, 0.5), (7, 0.75)):
                rank = math.ceil(p * n)
                lo = ordered[max(0, rank - 1 - int(0.01 * n))]
                hi = ordered[min(n - 1, rank - 1 + int(0.01 * n))]
                assert lo <= row[idx] <= hi, (column, p)


def test_batch_scoring_logs_each_accepted_request_once(spark, small_dir, tmp_path):
    model, _ = models.fit_pipeline(feat.model_rows(cleaning_jobs.exact_silver(spark, small_dir)),
                                   models.elastic_net())
    requests = request_jobs.requests_table(spark, small_dir)
    log, quarantine = str(tmp_path / "log"), str(tmp_path / "q")
    existing = f"{small_dir}/eta_predictions.parquet"
    scored = request_jobs.run_score_requests(requests, model, [existing], log, quarantine,
                                             run_id="r1")
    accepted = {r[0] for r in rows(request_jobs.accepted_requests(spark, small_dir).select("request_id"))}
    got = rows(scored.select("request_id", "predicted_duration", "trip_duration"))
    assert {r[0] for r in got} == accepted and len(got) == len(accepted)
    assert all(r[2] == round(r[1] + 0.0, 2) or abs(r[2] - r[1]) <= 0.005 + 1e-9 for r in got)
    logged = read_appended(spark, log)
    top = spark.read.parquet(existing).agg(F.max("id")).first()[0]
    assert logged.count() == len(accepted) and logged.agg(F.min("id")).first()[0] > top
    request_jobs.run_score_requests(requests, model, [existing], log, quarantine, run_id="r1")
    assert read_appended(spark, log).count() == len(accepted)
    rejected = spark.read.parquet(quarantine).count()
    assert rejected == request_jobs.request_rejections(spark, small_dir).count()


def test_files_that_disagree_on_a_type_are_reported(spark, tmp_path):
    folder = f"{tmp_path}/trip_records.parquet"
    for kind in ("int", "int", "int", "bigint", "bigint"):
        spark.range(2).selectExpr(f"CAST(id AS {kind}) AS VendorID", "1.5D AS trip_distance").coalesce(1).write.mode(
            "append").parquet(folder)
    report = {r[0]: r[1:] for r in rows(cleaning_jobs.bronze_schema_report(spark, str(tmp_path)))}
    assert report["VendorID"] == ("int", "bigint|int", "type")
    assert report["trip_distance"] == ("double", "double", "ok")
    conflicts = rows(cleaning_jobs.bronze_type_conflicts(spark, str(tmp_path)))
    assert len({r[0] for r in conflicts}) == 2 and {r[1:] for r in conflicts} == {("VendorID", "int", "bigint")}


def test_schema_report_matches_sql(spark, small_dir):
    got = sorted(rows(cleaning_jobs.bronze_schema_report(spark, small_dir)))
    want = sorted(duck(small_dir).sql(cleaning_jobs.BRONZE_SCHEMA_REPORT_SQL).fetchall())
    assert got == want


def test_command_line_runner_writes_a_version(spark, small_dir, tmp_path):
    from farebox.__main__ import find_job, main
    from farebox.plans.silver import read_table
    assert find_job("trips_by_hour").__name__ == "trips_by_hour"
    main(["trips_by_hour", small_dir, "--write", str(tmp_path / "out")])
    assert read_table(spark, str(tmp_path / "out")).count() == 24


def test_command_line_runner_explains_a_plan(spark, small_dir, capsys):
    from farebox.__main__ import main
    main(["payment_report", small_dir, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out
