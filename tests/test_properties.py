"""Property checks of the date decoder against Python date arithmetic."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions import decode

EPOCH = dt.date(1960, 1, 1)


def expected(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    days = int(x)  # truncates toward zero
    try:
        return EPOCH + dt.timedelta(days=days)
    except OverflowError:
        return None


values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                   st.floats(min_value=-800_000, max_value=3_000_000),
                   st.integers(min_value=-715_600, max_value=2_936_600).map(float))


@settings(max_examples=20, deadline=None)
@given(st.lists(values, min_size=1, max_size=60))
def test_sas_date_agrees_with_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(decode.sas_date("x")).collect()]
    assert got == [expected(x) for x in xs]
