"""SQL over the raw inputs named as views, with the decoders as SQL functions."""

from landfall.functions.decode import register_sql_functions
from landfall.plans.fact import decode_arrivals
from landfall.sources import tables
from tests.oracle import bag


def test_sql_over_views_matches_the_dataframe_fact(spark, sf0001):
    assert tables.register_views(spark, sf0001) == list(tables.INPUT_NAMES)
    register_sql_functions(spark)
    via_sql = spark.sql("""
        SELECT try_cast(cicid AS INT) AS immigration_id, i94port AS port_code,
               convert_mode(i94mode) AS mode_of_travel, convert_visatype(i94visa) AS visa_type,
               datetime_from_sas(arrdate) AS arrival_date
        FROM arrivals""")
    via_df = decode_arrivals(tables.arrivals(spark, sf0001)).select(
        "immigration_id", "port_code", "mode_of_travel", "visa_type", "arrival_date")
    assert bag(via_sql) == bag(via_df)
    counts = {r[0]: r[1] for r in spark.sql(
        "SELECT 'ports', count(*) FROM port_codes UNION ALL SELECT 'countries', count(*) FROM country_codes"
    ).collect()}
    assert counts == {"ports": tables.port_codes(spark, sf0001).count(),
                      "countries": tables.country_codes(spark, sf0001).count()}
