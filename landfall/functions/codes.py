"""Code lists used to classify ports and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter codes of the 50 US states, the District of Columbia, Puerto Rico,
# Guam and the US Virgin Islands.
US_STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC", "PR", "GU", "VI",
)

# Prefixes of country list names that mark a code as not a real country.
INVALID_COUNTRY_PREFIXES = ("INVALID", "No Country Code", "Collapsed")

# Port list city values that mark a placeholder port.
NO_PORT_CITY = "No PORT Code"
COLLAPSED_PREFIX = "Collapsed"


def is_us_state(state: Column) -> Column:
    """True when the trimmed state is a US state code (case as written)."""
    return F.coalesce(F.trim(state).isin(*US_STATE_CODES), F.lit(False))


def is_placeholder_port(city: Column) -> Column:
    """True for a NULL city, 'No PORT Code' or a city starting with 'Collapsed'."""
    return city.isNull() | (city == NO_PORT_CITY) | city.startswith(COLLAPSED_PREFIX)


def is_invalid_country(name: Column) -> Column:
    """True when a country list name marks an invalid, unnamed or collapsed code."""
    cond = F.lit(False)
    for prefix in INVALID_COUNTRY_PREFIXES:
        cond = cond | name.startswith(prefix)
    return cond
