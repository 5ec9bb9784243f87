"""Property checks of strict date parsing against a plain-Python parser (inputs are generated)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter import functions as fn

PATTERN = re.compile(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$")


def python_parse(text):
    if text is None or not PATTERN.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


timestamps = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)
near_misses = st.builds(
    lambda m, d, y, h, mi, s, ap: f"{m}/{d}/{y} {h}:{mi}:{s} {ap}",
    st.integers(0, 13).map(str),
    st.integers(0, 32).map(lambda v: f"{v:02d}" if v % 2 else str(v)),
    st.integers(1999, 2025).map(str),
    st.integers(0, 13).map(lambda v: f"{v:02d}"),
    st.integers(0, 60).map(lambda v: f"{v:02d}"),
    st.integers(0, 60).map(lambda v: f"{v:02d}"),
    st.sampled_from(["AM", "PM", "am", "XM"]),
)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(timestamps, max_size=150),
    st.lists(near_misses, max_size=150),
    st.lists(st.text(max_size=24), max_size=50),
)
def test_strict_parse_agrees_with_python(spark, valid, near, junk):
    if not (valid or near or junk):
        return
    texts = [t.strftime("%m/%d/%Y %I:%M:%S %p") for t in valid] + near + junk
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.selectExpr(fn.timestamp_12h("x")).collect()]
    assert got == [python_parse(t) for t in texts]
    assert got[: len(valid)] == valid
