"""Dimension builds on small port, airport, demographics and temperature rows built here.

Names and codes are invented for the tests.
"""

import datetime as dt

from landfall.plans import dimensions

PORTS = [("P01", "SPRINGFIELD", "IL"), ("P02", "SPRINGFIELD", "IL"), ("P03", "PORTLAND", "OR"),
         ("P04", "PORTLAND", "ME"), ("P05", "LAKESIDE", " TX"), ("P06", None, "NY"),
         ("P07", "HILLTOWN", "CA")]
PORT_SCHEMA = "Code string, City string, State string"


def ports(spark):
    return spark.createDataFrame(PORTS, PORT_SCHEMA)


def test_demographics_fan_out_and_untrimmed_state(spark):
    demo = spark.createDataFrame(
        [("Springfield", "Illinois", 35.0, 1, 1, 100, 1, 10, 2.5, "IL", r, 5) for r in ("A", "B", "C")]
        + [("Springfield", "Illinois", 35.0, 1, 1, 100, 1, 10, 2.5, "IL", "A", 5)]  # repeated row
        + [("Lakeside", "Texas", 30.0, 1, 1, 50, 1, 5, 2.0, "TX", "A", 2)],
        "City string, State string, Median_Age double, Male_Population int, Female_Population int, "
        "Total_Population int, Number_of_Veterans int, Foreign_born int, Average_Household_Size double, "
        "State_Code string, Race string, Count int")
    out = dimensions.demographics_dimension(ports(spark), demo).collect()
    assert len(out) == 6  # two port codes x three races; the repeat counts once
    assert {r.Port_Code for r in out} == {"P01", "P02"}  # ' TX' matches nothing


def test_airport_match_rules(spark):
    schema = ("ident string, type string, name string, elevation_ft int, continent string, "
              "iso_country string, iso_region string, municipality string, gps_code string, "
              "iata_code string, local_code string, coordinates string")
    rows = [
        ("A1", "large_airport", "one", 13, "NA", "US", "US-IL", "x", "g", "P01", "l", "-89.6, 39.8"),
        ("A2", "small_airport", "dup", None, "NA", "US", "US-IL", "x", "g", "P01", "l", "-89.6"),
        ("A3", "closed", "shut", 5, "NA", "US", "US-IL", "x", "g", "P01", "l", "1, 2"),
        ("A4", None, "untyped", 5, "NA", "US", "US-IL", "x", "g", "P01", "l", "1, 2"),
        ("A5", "heliport", "abroad", 5, "NA", "CA", "US-IL", "x", "g", "P01", "l", "1, 2"),
        ("A6", "heliport", "wrong region", 5, "NA", "US", "US-WI", "x", "g", "P01", "l", "1, 2"),
        ("A7", "heliport", "trimmed", -100, "NA", "US", "US-TX", "x", "g", "P05", "l", "x,y"),
    ]
    out = {r.name: r for r in dimensions.airport_dimension(
        ports(spark), spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"one", "dup", "trimmed"}
    assert (out["one"].elevation_feet, out["one"].elevation_metres) == (13, 4)
    assert (out["dup"].elevation_feet, out["dup"].latitude) == (0, None)
    assert out["trimmed"].State_Code == " TX" and out["trimmed"].elevation_metres == -30
    assert out["trimmed"].longitude is None


def test_country_dimension_skips_null_newest_reading(spark):
    codes = spark.createDataFrame([(101, "ALPHA"), (102, "BETA"), (103, "GAMMA")],
                                  "Code bigint, Country string")
    d = dt.date
    temps = spark.createDataFrame([
        (d(2013, 8, 1), 10.0, 0.1, "Alpha"), (d(2013, 9, 1), None, None, "Alpha"),
        (d(2013, 9, 1), 5.0, 0.2, "Beta"), (d(2013, 9, 1), 6.0, 0.3, "Beta"),
        (d(1999, 12, 31), 1.0, 0.1, "Gamma")],
        "dt date, AverageTemperature double, AverageTemperatureUncertainty double, Country string")
    out = sorted(tuple(r) for r in dimensions.country_dimension(codes, temps).collect())
    assert out == [(101, "ALPHA", d(2013, 8, 1), 10.0, 0.1), (102, "BETA", d(2013, 9, 1), 5.0, 0.2),
                   (102, "BETA", d(2013, 9, 1), 6.0, 0.3), (103, "GAMMA", None, None, None)]


def test_city_temperature_keeps_null_newest_and_ties(spark):
    d = dt.date
    temps = spark.createDataFrame([
        (d(2013, 8, 1), 20.0, 0.1, "Portland", "United States", "1N", "1W"),
        (d(2013, 9, 1), None, None, "Portland", "United States", "1N", "1W"),
        (d(2013, 9, 1), None, None, "Portland", "United States", "1N", "1W"),
        (d(2013, 9, 1), 18.0, 0.2, "Springfield", "United States", "2N", "2W"),
        (d(2013, 9, 1), 19.0, 0.2, "Springfield", "United States", "3N", "3W"),
        (d(2013, 9, 1), 30.0, 0.2, "Hilltown", "Canada", "4N", "4W")],
        "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, "
        "Country string, Latitude string, Longitude string")
    out = sorted((r.Port_Code, r.AverageTemperature) for r in
                 dimensions.city_temperature_dimension(ports(spark), temps).collect())
    # Both Portlands share the NULL newest reading (state is ignored), once each.
    assert out == [("P01", 18.0), ("P01", 19.0), ("P02", 18.0), ("P02", 19.0),
                   ("P03", None), ("P04", None)]


def test_port_dimension_and_clean_ports(spark):
    dim = dimensions.port_dimension(ports(spark)).collect()
    assert [tuple(r) for r in dim] == PORTS
    clean = {r.Port_Code: r for r in dimensions.clean_ports(ports(spark)).collect()}
    assert clean["P05"].State_Code == "TX" and clean["P05"].is_us
    assert clean["P06"].is_placeholder and not clean["P01"].is_placeholder
