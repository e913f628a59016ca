"""Record history, withdrawals and presence on small cases. All records are made up for the tests."""

import datetime as dt
import random

import pytest

from landfall.plans import fact, records, reports, star
from landfall.plans.fact import decode_arrivals
from landfall.sources import tables
from landfall.streaming import history, upsert
from tests.landing import record
from tests.oracle import bag

D = dt.date


def rows_of(spark, rows):
    return decode_arrivals(spark.createDataFrame(rows, tables.ARRIVALS), *records.LANDING_ORDER)


def visit(cicid, file, departure=None, month=1):
    return record(cicid, month, "AAA", D(2016, month, 5), departure, landing_file=f"f{file}",
                  landed=dt.datetime(2016, file + 1, 6, tzinfo=dt.timezone.utc))


def test_withdrawn_file_gives_back_what_it_replaced(spark, workdir):
    files = {1: [visit(1, 1), visit(2, 1)],
             2: [visit(1, 2, D(2016, 1, 9)), visit(3, 2, month=3), visit(2, 2)],
             3: [visit(2, 3, D(2016, 1, 8))]}
    table = f"{workdir}/history"
    for file, rows in files.items():
        history.extend_history(spark, spark.createDataFrame(rows, tables.ARRIVALS), table, f"{workdir}/load-{file}")
    before = bag(history.current_versions(spark, table))
    assert before == bag(upsert.latest_versions(rows_of(spark, sum(files.values(), []))).drop("landed_at"))
    for attempt in range(2):
        history.withdraw(spark, table, "f2", f"{workdir}/withdrawal-{attempt}")
        assert bag(history.current_versions(spark, table)) == bag(upsert.latest_versions(
            rows_of(spark, files[1] + files[3])).drop("landed_at"))
    history.withdraw(spark, table, "never landed", f"{workdir}/withdrawal-none")
    history.extend_history(spark, spark.createDataFrame(files[2], tables.ARRIVALS), table, f"{workdir}/again")
    assert bag(history.current_versions(spark, table)) == before


def test_presence_equals_a_count_of_every_day(spark):
    rng = random.Random(2)
    stays = [(rng.choice(["FL", "fl", None]), rng.choice([None, D(2016, 1, 1) + dt.timedelta(rng.randint(0, 40))]),
              rng.choice([None, D(2016, 1, 1) + dt.timedelta(rng.randint(0, 400))])) for _ in range(500)]
    stays.append(("FL", D(1016, 1, 1), D(9999, 12, 31)))
    good = [s for s in stays if s[1] and (s[2] is None or s[2] >= s[1])]
    expected = {(state, day): (sum(s[0] == state and s[1] <= day and s[2] is not None and day <= s[2] for s in good),
                               sum(s[0] == state and s[1] <= day and s[2] is None for s in good))
                for state, day, _ in good}
    found = records.present_by_day(spark.createDataFrame(stays, "state_of_stay string, arrival_date date, departure_date date"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_staying_share_falls_with_departures_only(spark):
    stays = spark.createDataFrame([("B", 1, True), ("B", 2, False), ("B", 3, True), ("B", 3, True), ("B", 5, False)],
                                  "visa_type string, days int, finished boolean")
    found = sorted(map(tuple, records.staying_share(stays).collect()))
    assert found == [("B", 1, 5, 1, 0.8), ("B", 3, 3, 2, pytest.approx(0.8 / 3))]


@pytest.fixture()
def lake(spark, workdir):
    """Raw inputs without a row, but for arrivals that a test adds."""
    def write(arrivals):
        for name, schema in tables.INPUT_SCHEMAS.items():
            spark.createDataFrame(arrivals if name == "arrivals" else [], schema).write.parquet(f"{workdir}/{name}.parquet")
        return workdir
    return write


def test_jobs_on_empty_inputs(spark, lake):
    root = lake([])
    assert {r["rows"] for r in star.build_star_schema(spark, root).collect()} == {0}
    assert reports.monthly_summary(spark, root).count() == 0
    assert fact.load_arrivals_fact(spark, root).count() == 0
    assert records.arrival_version_history(spark, root).count() == 0
    assert records.visitors_present_by_day(spark, root).count() == 0


def test_extreme_birth_years_fail_no_job(spark, lake):
    root = lake([record(1, 1, "AAA", D(2016, 1, 5), biryear=-2147483000.0), record(2, 1, "AAA", D(2016, 1, 5), biryear=1802.0)])
    assert {r["age"] for r in reports.arrivals_enriched(spark, root).collect()} == {None, 214}
    assert reports.age_profile_by_citizenship(spark, root).first()["age_band"] == "unknown"
