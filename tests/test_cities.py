"""City profiles and spelling suggestions on places and arrivals made up for the tests."""

from landfall.plans import cities
from landfall.sources import tables


def test_ties_missing_names_and_shared_cities(spark):
    ports = spark.createDataFrame([("A", "ERIE", "PA"), ("B", "ERIE", "PA"), ("C", None, None), ("D", "LIMA", "PERU")],
                                  tables.PORT_CODES)
    fact = spark.createDataFrame(
        [("A", 5, 9), ("B", 3, 7), ("B", None, None), ("B", None, None), ("C", 1, 2 ** 31 - 1), ("?", 1, 1)],
        "port_code string, Month int, country_of_citizenship int")
    empty = [spark.createDataFrame([], s) for s in (tables.AIRPORT_CODES, tables.CITY_DEMOGRAPHICS, tables.CITY_TEMPERATURES)]
    countries = spark.createDataFrame([(7, "UTOPIA")], tables.COUNTRY_CODES)
    rows = {(r.Port_City, r.State_Code): tuple(r)[2:] for r in cities.city_profiles(fact, ports, countries, *empty).collect()}
    assert rows == {("ERIE", "PA"): (2, 0, None, None, 4, 3, 7, "UTOPIA", None),
                    (None, None): (1, 0, None, None, 1, 1, 2 ** 31 - 1, None, None),
                    ("LIMA", "PERU"): (1, 0, None, None, 0, None, None, None, None)}


def test_nearest_names_keep_ties_and_leave_known_cities_out(spark):
    ports = spark.createDataFrame([("A", "Eri", " PA"), ("B", "ERIE", "PA"), ("C", "ERIE", "OH"), ("D", None, "PA")],
                                  tables.PORT_CODES)
    people = spark.createDataFrame([("Erie", "pa"), ("ERI E", "PA"), ("Brie", "PA"), ("eris", "PA"), ("Eris", "PA")],
                                   "City string, State_Code string")
    readings = spark.createDataFrame([], tables.CITY_TEMPERATURES)
    found = {tuple(r) for r in cities.nearest_names(ports, people, readings).collect()}
    assert found == {("A", "Eri", "demographics", "ERIE", 1), ("A", "Eri", "demographics", "ERIS", 1)}
