"""Randomised checks against plain-Python versions of the same rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hemaflow.functions.bands import AGE_BANDS, FREQUENCY_BANDS, GAP_BANDS
from hemaflow.operators.histogram import equal_width_histogram
from hemaflow.plans import facility, regions
from tests import fixtures as fx

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_band(bands, x):
    edges = list(bands.edges) + ([math.inf] if len(bands.edges) == len(bands.labels) else [])
    for i in range(len(bands.labels)):
        lo, hi = edges[i], edges[i + 1]
        if (lo < x <= hi) if bands.right_closed else (lo <= x < hi):
            return i + 1
    return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-20, 900)), min_size=1, max_size=40))
def test_bands_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = df.select(
        AGE_BANDS.ordinal("x").alias("a"), FREQUENCY_BANDS.ordinal("x").alias("f"), GAP_BANDS.ordinal("x").alias("g")
    ).collect()
    for v, r in zip(values, got):
        expect = (None, None, None) if v is None else tuple(python_band(b, v) for b in (AGE_BANDS, FREQUENCY_BANDS, GAP_BANDS))
        assert (r.a, r.f, r.g) == expect


@SETTINGS
@given(st.lists(st.integers(1, 25), min_size=1, max_size=60), st.integers(1, 30))
def test_histogram_matches_plain_python(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = {r.bin: (r.lower, r.upper, r.rows) for r in equal_width_histogram(df, "x", bins).collect()}
    lo, hi = float(min(values)), float(max(values))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    assert sorted(got) == list(range(1, bins + 1))
    for b, (lower, upper, n) in got.items():
        assert lower == lo + (b - 1) * w and upper == lo + b * w
        expect = sum(1 for v in values if lower <= v < upper or (b == bins and v == hi))
        assert n == expect
    assert sum(n for _, _, n in got.values()) == len(values)


landing = st.tuples(
    st.sampled_from(["2024-01-01", "2024-01-02", "2024-02-30", "n/a", "", None]),
    st.sampled_from(["H1", "H1 ", "h1", "H2"]),
    st.one_of(st.none(), st.integers(0, 50)),
    st.integers(0, 3),
)


@SETTINGS
@given(st.lists(landing, min_size=1, max_size=30))
def test_current_rows_keep_the_latest_landing(spark, rows):
    base = dt.datetime(2024, 3, 1)
    facts = fx.facility_rows(
        spark, [(d, h, n, n, 0, 0, 0, base + dt.timedelta(hours=k)) for d, h, n, k in rows]
    )
    got = {(r.date.isoformat(), r.hospital): r.daily for r in facility.current_rows(facts, ("daily",)).collect()}
    expect = {}
    for d, h, n, k in rows:
        if d not in ("2024-01-01", "2024-01-02"):
            continue
        key = (d, h)
        rank = (k, n is not None, n if n is not None else 0)
        if key not in expect or rank > expect[key][0]:
            expect[key] = (rank, n)
    assert got == {key: v for key, (_, v) in expect.items()}


def month_end(d):
    first_next = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first_next - dt.timedelta(days=1)


def python_reporting_gaps(rows, mapping):
    """Walk the calendar month by month for each mapped facility."""
    days = {}
    for text, hospital in rows:
        try:
            day = dt.date.fromisoformat(text)
        except (TypeError, ValueError):
            continue
        days.setdefault(hospital, set()).add(day)
    if not days:
        return []
    last_month = month_end(max(max(d) for d in days.values()))
    out = []
    for hospital, reported in days.items():
        if hospital not in mapping:
            continue
        months = {month_end(d) for d in reported}
        m = month_end(min(reported))
        while m < last_month:
            nxt = month_end(m + dt.timedelta(days=1))
            if m in months and nxt not in months:
                later = [d for d in reported if d > nxt]
                last = max(d for d in reported if month_end(d) == m)
                out.append((mapping[hospital], nxt, hospital, last, min(later) if later else None))
            m = nxt
    return sorted(out)


gap_landing = st.tuples(
    st.one_of(
        st.integers(0, 200).map(lambda n: (dt.date(2023, 11, 1) + dt.timedelta(days=n)).isoformat()),
        st.sampled_from(["2024-02-30", "n/a", None]),
    ),
    st.sampled_from(["H1", "H2", "H3", "HX"]),
)


@SETTINGS
@given(st.lists(gap_landing, min_size=1, max_size=40))
def test_reporting_gaps_match_a_calendar_walk(spark, rows):
    mapping = {"H1": "North", "H2": "South", "H3": "North"}
    lookup = spark.createDataFrame(sorted(mapping.items()), "hospital string, state string")
    facts = fx.facility_rows(spark, [(text, h, 1, 1, 0, 0, 0) for text, h in rows])
    got = sorted(tuple(r) for r in regions.facility_reporting_gaps_by_region(facts, lookup).collect())
    assert got == python_reporting_gaps(rows, mapping)
