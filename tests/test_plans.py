"""Physical plans: no Python evaluation outside SAS ingestion, broadcast lookups, pushdown."""

import contextlib
import io

import pytest

from landfall.plans import approx, climate, places, quality, rankings, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

JOBS = [rankings.top_cities_by_month, rankings.top_citizenships_by_port, rankings.busiest_flights,
        reports.arrivals_enriched, reports.rolling_7day_port_arrivals, reports.visitor_reentry_gaps,
        reports.overstay_by_citizenship, reports.destination_state_flows, quality.constraint_report,
        quality.unmatched_port_codes, climate.temperature_gap_fill, climate.arrivals_vs_climate,
        places.foreign_born_correlation, places.airport_port_coverage,
        approx.approx_distinct_visitors_by_citizenship, approx.approx_stay_quantiles]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_lookup_is_broadcast_and_scan_is_pruned(spark, sf0001):
    df = rankings.top_cities_by_month(spark, sf0001)
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    assert "ReadSchema: struct<i94yr:double,i94mon:double,i94port:string>" in formatted
    assert "PushedFilters: [IsNotNull(i94port)]" in formatted


def test_rank_filter_is_a_group_limit(spark, sf0001):
    assert "WindowGroupLimit" in plan(rankings.top_ports_by_month(spark, sf0001))


def test_partial_aggregation_before_shuffle(spark, sf0001):
    text = plan(reports.daily_port_arrivals(spark, sf0001))
    assert "partial_count" in text


def test_id_lookup_reaches_the_scan(spark, sf0001):
    pushed = plan(quality.arrival_by_id(spark, sf0001, 17)).split("PushedFilters: [")[1]
    assert "cicid,16.0" in pushed
