"""Trip files delivered one after another: incremental silver, replaced files, and ids that outlast both.

Trips are taken from the test tables and cut into files here.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.operators.identity import with_trip_ids, with_trip_ids_in_place
from farebox.operators.sampling import assign_split, training_split
from farebox.plans import cleaning_jobs
from farebox.plans.incremental_silver import read_silver, update_silver
from farebox.plans.silver import silver_trips
from farebox.schemas import BRONZE_COLUMNS
from farebox.sources.landing import land_trip_files, read_landed_trips
from farebox.sources.tables import new_version_path


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    trips = cleaning_jobs.bronze(spark, small_dir).cache()
    yield trips
    trips.unpersist()  # else later tests that look at plans would see this copy instead of the files


def test_silver_follows_every_delivery(spark, raw, tmp_path):
    delivered, root = str(tmp_path / "in"), str(tmp_path / "silver")
    length = F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")
    # Short rides first: each later delivery moves the fences and lets earlier trips in or out.
    parts = [raw.where(length < 600), raw.where(length.between(600, 1500)), raw.where((length > 1500) | length.isNull()),
             raw.where(length < 300)]
    so_far = raw.where("false")
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(delivered)
        so_far = so_far.unionAll(part)
        assert _same(update_silver(spark, delivered, root), silver_trips(so_far))
    before = sorted(p.name for p in (tmp_path / "silver" / "trips").iterdir())
    assert _same(update_silver(spark, delivered, root), silver_trips(so_far))  # nothing new
    assert sorted(p.name for p in (tmp_path / "silver" / "trips").iterdir()) == before and len(before) == 4


def test_silver_of_no_valid_trip_is_empty(spark, raw, tmp_path):
    raw.where("trip_distance < 0").write.parquet(str(tmp_path / "in"))
    assert update_silver(spark, str(tmp_path / "in"), str(tmp_path / "silver")).count() == 0


def test_delivery_that_broke_off_is_taken_up_again(spark, raw, tmp_path):
    delivered, root = str(tmp_path / "in"), str(tmp_path / "silver")
    raw.coalesce(1).write.parquet(delivered)
    raw.limit(50).write.parquet(f"{new_version_path(root + '/trips', key='batch')}/whole_minutes=5")  # in no ledger
    assert _same(update_silver(spark, delivered, root), silver_trips(raw))
    assert _same(read_silver(spark, root), silver_trips(raw))


def test_changed_file_replaces_its_rows(spark, raw, tmp_path):
    delivered, store, root = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "silver")
    raw.limit(300).coalesce(1).write.parquet(delivered)
    land_trip_files(spark, delivered, store), update_silver(spark, delivered, root)
    (name,) = [p for p in (tmp_path / "in").iterdir() if p.name.startswith("part")]
    fresh = str(tmp_path / "fresh")
    other = raw.subtract(raw.limit(300)).limit(200)
    other.coalesce(1).write.parquet(fresh)
    (changed,) = [p for p in (tmp_path / "fresh").iterdir() if p.name.startswith("part")]
    name.write_bytes(changed.read_bytes())
    (tmp_path / "in" / f".{name.name}.crc").unlink()
    now = spark.read.parquet(fresh)
    assert land_trip_files(spark, delivered, store) == 200
    assert _same(read_landed_trips(spark, store).select(*BRONZE_COLUMNS), now)
    assert _same(update_silver(spark, delivered, root), silver_trips(now))


def test_trip_ids_and_split_do_not_depend_on_files(spark, raw):
    def keyed(rows):
        split = assign_split(with_trip_ids(rows))
        return {r.trip_id: tuple(r) for r in split.withColumn("row", F.to_json(F.struct(*BRONZE_COLUMNS)))
                .select("trip_id", "copy", "split", "row").collect()}

    many = raw.unionAll(raw.limit(40)).unionAll(raw.limit(40))
    one, other = keyed(many.coalesce(1)), keyed(many.orderBy(F.rand(3)).repartition(20))
    assert one == other and len(one) == many.count()
    assert keyed(raw).items() <= one.items()  # later rows change nothing for earlier ones
    n, train = len(one), sum(r[2] == "train" for r in one.values())
    assert abs(train - 0.8 * n) <= 4 * (0.16 * n) ** 0.5


def test_equal_rows_are_numbered_from_one(spark):
    rows = [(0.0, None, 1)] * 3 + [(-0.0, None, 1)] + [(float("nan"), 1, None)] * 2 + [(None, 1, None), (None, None, 1)]
    made = spark.createDataFrame(rows, "x double, y long, z long").repartition(5)
    got = with_trip_ids(made, made.columns).collect()
    assert Counter(r["copy"] for r in got) == {1: 4, 2: 2, 3: 1, 4: 1} and len({r.trip_id for r in got}) == len(rows)


@pytest.mark.parametrize("most", [0, 1000])
def test_ids_given_in_place_are_the_same(spark, raw, most):
    many = raw.unionAll(raw.limit(40)).unionAll(raw.limit(40)).repartition(7)
    got = with_trip_ids_in_place(many, most=most)
    assert got.columns == with_trip_ids(many).columns
    assert _same(got, with_trip_ids(many))


def test_training_rows_lie_the_same_for_one_file_and_twenty(spark, raw):
    def laid(rows):
        split = training_split(rows, partitions=3).withColumn("part", F.input_file_name())
        parts = {}
        for r in split.collect():
            parts.setdefault(r.part.rsplit("/", 1)[1][:10], []).append(str(tuple(r)[:-1]))
        return parts

    rows = raw.select("trip_distance", "fare_amount")
    assert laid(rows.coalesce(1)) == laid(rows.repartition(20))
