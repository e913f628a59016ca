"""Jobs on landing files give one result, whatever the order, parts and batches in which the files arrive.

All records are made up for the tests.
"""

import datetime as dt
import itertools
import pathlib

import pytest

from landfall.operators.versions import latest_version
from landfall.plans.fact import FACT_COLUMNS, decode_arrivals
from landfall.plans.records import LANDING_ORDER, RECORD_KEY, SPAN_COLUMNS, record_history
from landfall.streaming import dedup, history, port_day_counts, summary, upsert
from tests.landing import local, record, write_landing_file
from tests.oracle import bag

D = dt.date


def files_of(folder):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}


def landed(month):
    return dt.datetime(2016, month, 6, tzinfo=dt.timezone.utc)


def visit(cicid, file, departure=None, arrival=D(2016, 1, 5), port="AAA", month=1):
    return record(cicid, month, port, arrival, departure, landing_file=f"f{file}", landed=landed(file + 1))


# Record 1 changes and changes back; 2 is restated unchanged; 3 moves to another port; 4 is late by then.
FILES = {
    "1": [visit(1, 1, D(2016, 1, 9)), visit(1, 1, D(2016, 1, 9)), visit(2, 1), visit(3, 1)],
    "2a": [visit(1, 2, D(2016, 2, 1)), visit(2, 2)],
    "2b": [visit(5, 2, arrival=D(2016, 5, 20), month=5)],
    "3": [visit(1, 3, D(2016, 1, 9)), visit(3, 3, port="BBB"), visit(4, 3, arrival=D(2016, 1, 2)),
          visit(6, 3, arrival=D(2016, 5, 1), month=5)],
}
ORDERS = [["1", "2a", "2b", "3"], ["3", "2b", "1", "2a"], ["2a", "3", "2b", "1"]]


@pytest.mark.parametrize("order, per_batch", [(ORDERS[0], 1000), *itertools.product(ORDERS[1:], [1, 2])])
def test_results_do_not_depend_on_order_parts_and_batches(spark, workdir, order, per_batch):
    landing = f"{local(workdir)}/landing"
    for i, name in enumerate(order):
        write_landing_file(spark, landing, name, FILES[name], i)
    rows = decode_arrivals(spark.read.parquet(landing), *LANDING_ORDER)

    history.run_history_stream(spark, landing, f"{workdir}/history", f"{workdir}/c1", per_batch)
    found = history.stored_history(spark, f"{workdir}/history")
    assert bag(found) == bag(record_history(rows).select(*FACT_COLUMNS, *SPAN_COLUMNS))
    changes = found.where("immigration_id = 1").orderBy("version").collect()
    assert [(r.departure_date, r.valid_from.month, r.valid_to and r.valid_to.month) for r in changes] == [
        (D(2016, 1, 9), 2, 3), (D(2016, 2, 1), 3, 4), (D(2016, 1, 9), 4, None)]
    assert found.where("immigration_id = 2").count() == 1

    dedup.run_first_version_stream(spark, landing, f"{workdir}/first", f"{workdir}/c2", per_batch)
    first = {r.immigration_id: r.landing_file for r in dedup.delivered(spark, f"{workdir}/first").collect()}
    assert first == {1: "f1", 2: "f1", 3: "f1", 4: "f3", 5: "f2", 6: "f3"}

    port_day_counts.run_port_day_counts(spark, landing, f"{workdir}/days", f"{workdir}/c3", per_batch)
    # File f3 may hold days from 2016-04-15 on, whichever part of f2 came last.
    days = port_day_counts.port_day_counts(spark, f"{workdir}/days").collect()
    assert {(r.port_code, r.arrival_date): r.arrivals for r in days} == {
        ("AAA", D(2016, 1, 5)): 6, ("AAA", D(2016, 5, 20)): 1, ("AAA", D(2016, 5, 1)): 1}
    assert port_day_counts.late_row_count(spark, f"{workdir}/days").first()[0] == 3


def test_summary_equals_a_rebuild_after_every_file_and_touches_only_its_months(spark, workdir):
    landing, out = f"{local(workdir)}/landing", f"{local(workdir)}/out"
    for i, name in enumerate(["1", "2b", "3", "2a", "1"]):       # the last one is a replay
        write_landing_file(spark, landing, f"{name}-{i}", FILES[name], i)
        summary.run_summary_stream(spark, landing, out, f"{workdir}/checkpoint")
        rows = decode_arrivals(spark.read.parquet(landing), *LANDING_ORDER)
        rebuilt = summary.added_up(summary.summarise(latest_version(rows, RECORD_KEY, LANDING_ORDER)))
        assert bag(summary.current_summary(spark, out)) == bag(rebuilt)
    assert bag(upsert.current_fact(spark, f"{out}/immigrations_table")) == bag(upsert.latest_versions(rows).drop("landed_at"))
    by_port = {r.port_code: (r.arrivals, r.stays, r.stay_days) for r in summary.current_summary(spark, out).where("Month = 1").collect()}
    assert by_port == {"AAA": (3, 1, 4), "BBB": (1, 0, 0)}
    before = files_of(f"{out}/monthly_summary/Year=2016/Month=5")
    write_landing_file(spark, landing, "late", [visit(9, 3)], 9)
    summary.run_summary_stream(spark, landing, out, f"{workdir}/checkpoint")
    assert before and before == files_of(f"{out}/monthly_summary/Year=2016/Month=5")
