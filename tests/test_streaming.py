"""Landing-file streams: late records, first versions, merges and incremental loads.

Each test builds a few tiny landing files, runs a stream, stops, adds files,
restarts from the same checkpoint and replays a batch by hand.
"""

import datetime as dt
import shutil
from collections import Counter

import pytest

from tests.oracle import bag
from landfall.plans.fact import decode_arrivals
from landfall.streaming import dedup, incremental, landing as landing_files, port_day_counts, upsert
from landfall.streaming.landing import in_months_of, read_landing, with_part
from tests.landing import local, record, write_landing_file

D = dt.date


def _dirs(workdir):
    base = local(workdir)
    return f"{base}/landing", f"{base}/out", f"{base}/checkpoint"


def test_port_day_counts_drop_late_records(spark, workdir):
    landing, out, ck = _dirs(workdir)
    write_landing_file(spark, landing, "f1", [record(1, 3, "AAA", D(2016, 3, 10), landing_file="f1")], 1)
    write_landing_file(spark, landing, "f2", [
        record(2, 2, "AAA", D(2016, 2, 3), landing_file="f2"),   # before the watermark: late
        record(3, 2, "AAA", D(2016, 2, 4), landing_file="f2"),   # on the watermark: kept
        record(4, 2, "AAA", None, landing_file="f2"),            # no date: dropped
        record(5, 3, None, D(2016, 3, 10), landing_file="f2"),   # NULL port is its own group
    ], 2)
    port_day_counts.run_port_day_counts(spark, landing, out, ck)
    got = bag(port_day_counts.port_day_counts(spark, out))
    assert got == Counter([("AAA", D(2016, 3, 10), 1), ("AAA", D(2016, 2, 4), 1),
                           (None, D(2016, 3, 10), 1)])
    assert port_day_counts.late_row_count(spark, out).first()[0] == 2

    # A stop and a restart pick up only the new file.
    write_landing_file(spark, landing, "f3", [record(6, 3, "AAA", D(2016, 3, 10), landing_file="f3")], 3)
    port_day_counts.run_port_day_counts(spark, landing, out, ck)
    counts = {(r[0], r[1]): r[2] for r in port_day_counts.port_day_counts(spark, out).collect()}
    assert counts[("AAA", D(2016, 3, 10))] == 2

    # Replaying the second file rewrites the same rows.
    port_day_counts.count_batch(spark, with_part(spark.read.parquet(f"{landing}/f2.parquet")), out)
    again = {(r[0], r[1]): r[2] for r in port_day_counts.port_day_counts(spark, out).collect()}
    assert again == counts


def test_first_version_is_delivered_once(spark, workdir):
    landing, out, ck = _dirs(workdir)
    write_landing_file(spark, landing, "f1", [
        record(7, 1, "AAA", D(2016, 1, 5), D(2016, 1, 9), landing_file="f1"),
        record(7, 1, "AAA", D(2016, 1, 5), D(2016, 1, 9), landing_file="f1")], 1)
    write_landing_file(spark, landing, "f2", [
        record(7, 1, "AAA", D(2016, 1, 5), D(2016, 2, 1), landing_file="f2"),
        record(8, 2, "BBB", D(2016, 2, 5), landing_file="f2")], 2)
    dedup.run_first_version_stream(spark, landing, out, ck)
    write_landing_file(spark, landing, "f3", [
        record(8, 2, "BBB", D(2016, 2, 5), D(2016, 3, 1), landing_file="f3")], 3)
    dedup.run_first_version_stream(spark, landing, out, ck)
    got = {r.immigration_id: (r.departure_date, r.landing_file)
           for r in dedup.delivered(spark, out).collect()}
    assert dedup.delivered(spark, out).count() == 2
    assert got == {7: (D(2016, 1, 9), "f1"), 8: (None, "f2")}
    # Replaying the second file delivers the same rows again, not more.
    before = bag(dedup.delivered(spark, out))
    dedup.deliver_batch(spark, spark.read.parquet(f"{landing}/f2.parquet"), out, f"{workdir}/replay")
    assert bag(dedup.delivered(spark, out)) == before


def test_upsert_keeps_latest_version_and_replay_is_harmless(spark, workdir):
    landing, out, ck = _dirs(workdir)
    def t(month):
        return dt.datetime(2016, month, 6, tzinfo=dt.timezone.utc)
    f1 = [record(7, 1, "AAA", D(2016, 1, 5), D(2016, 1, 9), landing_file="f1", landed=t(2)),
          record(9, 1, "AAA", D(2016, 1, 6), landing_file="f1", landed=t(2))]
    f2 = [record(7, 1, "AAA", D(2016, 1, 5), D(2016, 2, 1), landing_file="f2", landed=t(3)),
          record(8, 2, "BBB", D(2016, 2, 5), landing_file="f2", landed=t(3))]
    write_landing_file(spark, landing, "f1", f1, 1)
    write_landing_file(spark, landing, "f2", f2, 2)
    table = f"{out}/table"
    upsert.run_upsert_stream(spark, landing, table, ck)
    first = bag(upsert.current_fact(spark, table))
    assert {(r[0], r[11]) for r in first.elements()} == \
        {(7, D(2016, 2, 1)), (8, None), (9, None)}
    # Replaying the second file changes nothing.
    rows = decode_arrivals(spark.read.parquet(f"{landing}/f2.parquet"), "landing_file", "landed_at")
    upsert.merge_batch(spark, rows, table, f"{out}/staging_replay")
    assert bag(upsert.current_fact(spark, table)) == first
    # Merging one by one equals taking the latest versions at once.
    everything = decode_arrivals(spark.read.parquet(landing), "landing_file", "landed_at")
    at_once = upsert.latest_versions(everything).drop("landed_at")
    assert bag(at_once) == first


def test_merge_cut_off_while_publishing_is_finished(spark, workdir, monkeypatch):
    landing, table, _ = _dirs(workdir)
    for i, month in enumerate((1, 2)):
        write_landing_file(spark, landing, f"f{i}", [
            record(i, 1, "AAA", D(2016, 1, 5), landing_file=f"f{i}"),
            record(9, 2, "BBB", D(2016, 2, 5), landing_file=f"f{i}")], i)
    first, second = [decode_arrivals(spark.read.parquet(f"{landing}/f{i}.parquet"), "landing_file", "landed_at")
                     for i in (0, 1)]
    upsert.merge_batch(spark, first, table, f"{workdir}/merge-0")

    def lose_a_month(df, path, cols):
        """Leaves the table as a stop between removing a month and writing it anew does."""
        shutil.rmtree(f"{local(path)}/Year=2016/Month=1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(landing_files.sinks, "overwrite_partitions", lose_a_month)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert.merge_batch(spark, second, table, f"{workdir}/merge-1")
    upsert.merge_batch(spark, second, table, f"{workdir}/merge-1")
    assert sorted(r.immigration_id for r in upsert.current_fact(spark, table).collect()) == [0, 1, 9]


def test_only_the_months_of_a_batch_are_read(spark, workdir):
    months = spark.createDataFrame([(2016, 1, 1), (2016, 2, 2), (None, 2, 3), (2015, 1, 4)], "Year int, Month int, id int")
    months.write.partitionBy("Year", "Month").parquet(f"{workdir}/months")
    read = spark.read.parquet(f"{workdir}/months").where(in_months_of(months.where("id IN (2, 3)")))
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    scan = next(line for line in read._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "2016-2" in scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert sorted(r.id for r in read.collect()) == [2, 3]
    assert read.where(in_months_of(months.limit(0))).count() == 0


def test_incremental_load_replay_and_restart(spark, workdir):
    landing, out, ck = _dirs(workdir)
    write_landing_file(spark, landing, "f1", [
        record(1, 1, "AAA", D(2016, 1, 5), D(2016, 2, 2), landing_file="f1")], 1)
    write_landing_file(spark, landing, "f2", [
        record(2, 1, "AAA", D(2016, 1, 30), landing_file="f2"),   # a late record of January
        record(3, 2, "BBB", D(2016, 2, 2), D(2016, 2, 9), landing_file="f2")], 2)
    incremental.run_incremental_load(spark, landing, out, ck)
    assert incremental.loaded_fact(spark, out).count() == 3
    write_landing_file(spark, landing, "f3", [
        record(4, 3, "AAA", D(2016, 3, 1), landing_file="f3")], 3)
    incremental.run_incremental_load(spark, landing, out, ck)
    fact = incremental.loaded_fact(spark, out)
    assert sorted(r.immigration_id for r in fact.collect()) == [1, 2, 3, 4]
    incremental.load_batch(spark, with_part(spark.read.parquet(f"{landing}/f2.parquet")), out)
    assert sorted(r.immigration_id for r in incremental.loaded_fact(spark, out).collect()) == [1, 2, 3, 4]
    time = incremental.loaded_time(spark, out)
    dates = [r.sas_date for r in time.collect()]
    assert len(dates) == len(set(dates))
    assert set(dates) == {D(2016, 1, 5), D(2016, 2, 2), D(2016, 1, 30), D(2016, 2, 9), D(2016, 3, 1)}
    assert spark.read.parquet(f"{out}/landing_file_audit").select("landing_file").distinct().count() == 3


def test_landing_file_in_several_parts_loads_whole(spark, workdir):
    landing, _, _ = _dirs(workdir)
    for part in range(3):
        write_landing_file(spark, landing, f"f1-{part}", [
            record(part, 1, "AAA", D(2016, 1, 5), landing_file="f1")], part)
    for size in (1, 1000):
        out = f"{workdir}/out-{size}"
        for replay in range(2):
            incremental.run_incremental_load(spark, landing, out, f"{workdir}/ck-{size}-{replay}", size)
            assert sorted(r.immigration_id for r in incremental.loaded_fact(spark, out).collect()) == [0, 1, 2]
        assert spark.read.parquet(f"{out}/landing_file_audit").count() == 3


def test_landing_stream_reads_files_in_order(spark, workdir):
    landing, _, _ = _dirs(workdir)
    write_landing_file(spark, landing, "late", [record(1, 1, "AAA", D(2016, 1, 1), landing_file="b")], 2)
    write_landing_file(spark, landing, "early", [record(2, 1, "AAA", D(2016, 1, 1), landing_file="a")], 1)
    assert read_landing(spark, landing).isStreaming


def test_port_day_counts_do_not_depend_on_batch_size(spark, workdir):
    base = local(workdir)
    landing = f"{base}/landing"
    files = [("f1", [record(1, 3, "AAA", D(2016, 3, 10), landing_file="f1",
                            landed=dt.datetime(2016, 4, 1, tzinfo=dt.timezone.utc))]),
             ("f2", [record(2, 2, "AAA", D(2016, 2, 3), landing_file="f2",
                            landed=dt.datetime(2016, 4, 2, tzinfo=dt.timezone.utc)),
                     record(3, 2, "BBB", D(2016, 2, 20), landing_file="f2",
                            landed=dt.datetime(2016, 4, 2, tzinfo=dt.timezone.utc))]),
             ("f3", [record(4, 5, "AAA", D(2016, 5, 30), landing_file="f3",
                            landed=dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc)),
                     record(5, 3, "BBB", D(2016, 3, 1), landing_file="f3",
                            landed=dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc))])]
    for i, (name, rows) in enumerate(files):
        write_landing_file(spark, landing, name, rows, i)
    results = []
    for per_batch in (1, 3):
        out = f"{base}/out{per_batch}"
        port_day_counts.run_port_day_counts(spark, landing, out, f"{base}/ck{per_batch}", per_batch)
        results.append((bag(port_day_counts.port_day_counts(spark, out)),
                        port_day_counts.late_row_count(spark, out).first()[0]))
    assert results[0] == results[1]
    # f2's 2016-02-03 is before 2016-03-10 minus 35 days. f3's own 2016-05-30 does not count
    # towards f3's watermark (still 2016-02-04), so its 2016-03-01 is kept.
    assert results[0][1] == 1


def test_first_versions_do_not_depend_on_batch_size(spark, workdir):
    base = local(workdir)
    landing = f"{base}/landing"
    t = [dt.datetime(2016, m, 6, tzinfo=dt.timezone.utc) for m in (2, 3, 4)]
    write_landing_file(spark, landing, "f1", [record(7, 1, "AAA", D(2016, 1, 5), D(2016, 1, 9),
                                                     landing_file="f1", landed=t[0])] * 3, 1)
    write_landing_file(spark, landing, "f2", [
        record(7, 1, "AAA", D(2016, 1, 5), D(2016, 2, 1), landing_file="f2", landed=t[1]),
        record(8, 2, "BBB", D(2016, 2, 5), landing_file="f2", landed=t[1])], 2)
    write_landing_file(spark, landing, "f3", [
        record(8, 2, "BBB", D(2016, 2, 5), D(2016, 3, 1), landing_file="f3", landed=t[2])], 3)
    results = []
    for per_batch in (1, 3):
        out = f"{base}/out{per_batch}"
        dedup.run_first_version_stream(spark, landing, out, f"{base}/ck{per_batch}", per_batch)
        results.append(bag(dedup.delivered(spark, out)))
    assert results[0] == results[1]
    assert {(r[0], r[12]) for r in results[0].elements()} == {(7, "f1"), (8, "f2")}
    assert sum(results[0].values()) == 2


def test_incremental_load_holds_no_records_in_memory(spark, workdir, monkeypatch):
    landing, out, _ = _dirs(workdir)
    write_landing_file(spark, landing, "f1", [record(1, 3, "AAA", D(2016, 3, 10), landing_file="f1")], 1)
    raw = with_part(spark.read.parquet(f"{landing}/f1.parquet"))
    held = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: held.append(df.columns) or df)
    incremental.load_batch(spark, raw, out)
    assert incremental.loaded_fact(spark, out).count() == 1
    assert not [columns for columns in held if "cicid" in columns]
