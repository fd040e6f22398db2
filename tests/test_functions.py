import datetime as dt
import math

from pyspark.sql import functions as F

from barlake.functions import decode_message, encode_tick, format_utc_offset, local_date, parse_instant, utc_date
from barlake.functions.messages import route_symbol


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    return [r.asDict() for r in df.select(decode_message(F.col("payload")).alias("d")).select("d.*").collect()]


def test_malformed_bodies_are_flagged(spark):
    texts = ['{"symbol":"QORB","close":', "", "   ", None, "[1, 2]", "123", "null", '{"a": 1} trailing', "{'symbol': 'A'}"]
    texts += ['{"symbol":"A"}{"symbol":"B"}', '{"symbol":"A"} junk}', '{"symbol":"A"},{"symbol":"B"}']
    texts += ['{"symbol":"A"},"x":2', '{"symbol":"A"},"message":{"symbol":"B"}', '{"symbol":"A"},', ',{"symbol":"A"}', '{"symbol":"A"}]', '[{"symbol":"A"}', "{}{}"]
    assert [d["malformed"] for d in _decode(spark, texts)] == [True] * len(texts)


def test_well_formed_objects_are_never_rejected(spark):
    texts = [
        "{}",
        '{"symbol": null, "volume": null}',
        '{"symbol": "A", "close": NaN, "timestamp": "junk", "currency": "EUR", "note": "x"}',
        '  {"symbol": "A"}  ',
    ]
    decoded = _decode(spark, texts)
    assert [d["malformed"] for d in decoded] == [False] * 4
    assert decoded[0]["symbol"] is None and decoded[1]["volume"] is None
    assert math.isnan(decoded[2]["close"]) and decoded[2]["timestamp"] == "junk"


def test_number_spelling_does_not_matter_and_text_is_exact(spark):
    a, b = _decode(spark, ['{"symbol": " tH\\u00d8", "open": 1.50, "volume": 7}', '{"volume": 7, "open": 1.5, "symbol": " tHØ"}'])
    assert a == b
    assert a["symbol"] == " tHØ" and a["open"] == 1.5 and a["volume"] == 7


def test_volume_spellings(spark):
    texts = ['{"volume": 100}', '{"volume": 100.0}', '{"volume": 1e2}', '{"volume": 100.5}', '{"volume": "x"}', '{"volume": -7}']
    assert [d["volume"] for d in _decode(spark, texts)] == [100, 100, 100, None, None, -7]


def test_routing_symbol(spark):
    texts = ['{"symbol": "QORB"}', '{"symbol": ""}', '{"symbol": null}', '{"open": 1}', '{"symbol": "QORB", ', "", '{"symbol": " qorb"}']
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    routes = [r.r for r in df.select(route_symbol(decode_message(F.col("payload")), F.col("payload")).alias("r")).collect()]
    assert routes == ["QORB", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", " qorb"]


def test_symbols_that_are_not_text_are_no_routes(spark):
    texts = ['{"symbol": 123}', '{"symbol": true}', '{"symbol": {"a": 1}}', '{"symbol": [1]}', '{"symbol": "123"}', '{"symbol": "true"}']
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    routes = [r.r for r in df.select(route_symbol(decode_message(F.col("payload")), F.col("payload")).alias("r")).collect()]
    assert routes == ["UNKNOWN"] * 4 + ["123", "true"]


def test_only_the_message_s_own_symbol_decides_the_route(spark):
    texts = ['{"symbol":700,"meta":{"symbol":"x"}}', '{"symb\\u006fl":"77"}', '{"symbol":"77","open":NaN}', '{"symbol":77, "open": -Infinity}']
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    routes = [r.r for r in df.select(route_symbol(decode_message(F.col("payload")), F.col("payload")).alias("r")).collect()]
    assert routes == ["UNKNOWN", "77", "77", "UNKNOWN"]


def test_times_without_seconds(spark):
    texts = ["2026-03-17 11:45", "2026-03-17T11:45Z", "2026-03-17 11:45-04:00", "2026-03-17T11:45 +0530", "2026-03-17 11:4", "2026-03-17 11:455"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    minutes = [r.m and r.m // 60_000_000 % 1440 for r in df.select(F.unix_micros(parse_instant(F.col("t"))).alias("m")).collect()]
    assert minutes == [705, 705, 945, 375, None, None]


def test_negative_zero_decodes_as_zero(spark):
    decoded = _decode(spark, ['{"open": -0.0}', '{"open": 0}'])
    assert [math.copysign(1, d["open"]) for d in decoded] == [1, 1]


def _instants(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.m for r in df.select(F.unix_micros(parse_instant(F.col("t"))).alias("m")).collect()]


def _micros(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_offset_spellings(spark):
    texts = ["2026-03-17 20:00:00+0530", "2026-03-17 19:30:00+05", "2026-03-17 20:00:00 +05:30", "2026-03-17 14:30:00 UTC"]
    assert _instants(spark, texts) == [_micros(2026, 3, 17, 14, 30)] * 4
    assert _instants(spark, ["2026-03-17 20:00:00+99", "2026-03-17 20:00:00 EST?"]) == [None, None]


def test_time_text_spellings(spark):
    texts = [
        "2026-03-17 10:30:00-04:00",
        "2026-03-17 14:30:00",
        "2026-03-17T10:30:00.000000-04:00",
        "2026-03-17T14:30:00Z",
        "2026-03-17T10:30:00-04:00",
        "2026-03-17",
        "2026-03-17 00:00:00+05:30",
    ]
    got = _instants(spark, texts)
    assert got[:5] == [_micros(2026, 3, 17, 14, 30)] * 5
    assert got[5] == _micros(2026, 3, 17)
    assert got[6] == _micros(2026, 3, 16, 18, 30)


def test_invalid_time_text_is_null(spark):
    texts = ["junk", "", "N/A", "2026-02-30 10:00:00", "17/03/2026 10:30", None, "2026", "2026-03-17 25:00:00"]
    assert _instants(spark, texts) == [None] * len(texts)


def test_parsing_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = _instants(spark, ["2026-03-17 14:30:00", "2026-03-17"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tokyo == [_micros(2026, 3, 17, 14, 30), _micros(2026, 3, 17)]


def test_dates_in_utc_and_in_zones(spark):
    df = spark.createDataFrame([("2026-03-17 00:00:00+08:00",), ("2026-03-08 06:30:00Z",), ("1969-12-31 23:59:59Z",)], "t string")
    rows = df.select(
        utc_date(parse_instant(F.col("t"))).alias("utc"),
        local_date(parse_instant(F.col("t")), "Asia/Hong_Kong").alias("hk"),
        local_date(parse_instant(F.col("t")), "America/New_York").alias("ny"),
    ).collect()
    assert (rows[0].utc, rows[0].hk) == (dt.date(2026, 3, 16), dt.date(2026, 3, 17))
    # 06:30 UTC on the day New York moves its clocks is 01:30 EST.
    assert rows[1].ny == dt.date(2026, 3, 8)
    assert rows[2].utc == dt.date(1969, 12, 31)


def test_encode_then_decode_gives_the_row_back(spark):
    rows = [
        ("QORB", dt.datetime(2026, 3, 17, 14, 30, 0, 123456, tzinfo=dt.timezone.utc), 1.5, float("nan"), 0.1 + 0.2, 1e-300, 318200),
        (None, None, None, None, None, None, None),
        ('we"ird\\ sym', dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc), -0.0, 1e21, 2.5, 3.0, -5),
    ]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint")
    value = encode_tick(
        F.col("symbol"), format_utc_offset(F.col("ts")), F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    )
    encoded = df.select("*", value.alias("value"))
    text = [r.v for r in encoded.select(F.col("value").cast("string").alias("v")).collect()]
    assert '"close":NaN' not in text[0] and '"high":NaN' in text[0]
    assert '"symbol":null' in text[1] and '"volume":null' in text[1]
    back = encoded.select(
        "symbol", "ts", "open", "high", "low", "close", "volume",
        decode_message(F.col("value").cast("string")).alias("d"),
    ).select(
        "*", F.unix_micros("ts").alias("m"), F.unix_micros(parse_instant(F.col("d.timestamp"))).alias("m2")
    ).collect()
    for r in back:
        assert r.d.symbol == r.symbol and r.d.volume == r.volume and r.m == r.m2
        for k in ("open", "high", "low", "close"):
            a, b = getattr(r, k), getattr(r.d, k)
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b
