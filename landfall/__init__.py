"""landfall: a Spark-native arrivals data lake.

Turns raw arrival records, port and country code lists, airports, city
demographics and temperature series into a Parquet star schema, loads new
landing files incrementally, reports on data quality and answers analytical
questions about where visitors arrive and where they come from.

Every job is a DataFrame transformation that runs on the caller's
SparkSession; no table is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
