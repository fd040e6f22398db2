"""Property checks over generated rows (made up for the tests)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions import decode_message, encode_tick, format_utc_offset, parse_instant

UTC = dt.timezone.utc

prices = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
symbols = st.one_of(st.none(), st.text(min_size=0, max_size=8))
instants = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1), timezones=st.just(UTC)),
)
volumes = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
rows = st.lists(st.tuples(symbols, instants, prices, prices, prices, prices, volumes), min_size=1, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@SETTINGS
@given(rows)
def test_decoding_an_encoded_tick_gives_it_back(spark, batch):
    schema = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint"
    df = spark.createDataFrame(batch, schema)
    value = encode_tick(
        F.col("symbol"), format_utc_offset(F.col("ts")), F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    )
    out = df.select(
        "*",
        F.unix_micros("ts").alias("m"),
        decode_message(value.cast("string")).alias("d"),
    ).select("*", F.unix_micros(parse_instant(F.col("d.timestamp"))).alias("m2")).collect()
    for r in out:
        assert not r.d.malformed
        assert _same(r.d.symbol, r.symbol) and _same(r.d.volume, r.volume) and _same(r.m2, r.m)
        for k in ("open", "high", "low", "close"):
            assert _same(getattr(r.d, k), getattr(r, k)), (k, getattr(r, k), getattr(r.d, k))


offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15)
local_times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
spellings = st.sampled_from(["space", "T", "T-micros", "Z", "none", "date"])


def _spell(local: dt.datetime, offset_minutes: int, how: str) -> tuple[str, int]:
    """Text for a local time and offset, and the instant it names in epoch micros."""
    tz = dt.timezone(dt.timedelta(minutes=offset_minutes))
    sign = "+" if offset_minutes >= 0 else "-"
    off = f"{sign}{abs(offset_minutes) // 60:02d}:{abs(offset_minutes) % 60:02d}"
    if how == "date":
        local = local.replace(hour=0, minute=0, second=0, microsecond=0)
        return local.strftime("%Y-%m-%d"), _micros(local.replace(tzinfo=UTC))
    if how == "none":
        local = local.replace(microsecond=0)
        return local.strftime("%Y-%m-%d %H:%M:%S"), _micros(local.replace(tzinfo=UTC))
    if how == "Z":
        local = local.replace(microsecond=0)
        return local.strftime("%Y-%m-%dT%H:%M:%SZ"), _micros(local.replace(tzinfo=UTC))
    if how == "T-micros":
        return local.strftime("%Y-%m-%dT%H:%M:%S.%f") + off, _micros(local.replace(tzinfo=tz))
    local = local.replace(microsecond=0)
    sep = " " if how == "space" else "T"
    return local.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + off, _micros(local.replace(tzinfo=tz))


def _micros(aware: dt.datetime) -> int:
    delta = aware - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@SETTINGS
@given(st.lists(st.tuples(local_times, offsets, spellings), min_size=1, max_size=80))
def test_time_text_names_the_right_instant(spark, cases):
    texts = [_spell(local, off, how) for local, off, how in cases]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.m for r in df.select(F.unix_micros(parse_instant(F.col("t"))).alias("m")).collect()]
    assert got == [m for _, m in texts]
