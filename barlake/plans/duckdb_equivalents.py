"""The jobs' results restated as DuckDB SQL over the same tables.

Each constant computes, in DuckDB, what one batch job returns, with the
input tables registered as views under their table names. The tests run
both and compare the results; they serve as an independent statement of
the rules, not as an execution path.
"""

# A payload that is one well-formed JSON object (DuckDB's parser accepts a bare NaN).
_OK = "CASE WHEN json_valid({t}) THEN json_type({t}) = 'OBJECT' ELSE false END"


def _text(t: str, key: str) -> str:
    return f"CASE WHEN ok THEN json_extract_string({t}, '$.{key}') END"


def _num(t: str, key: str, typ: str) -> str:
    return f"CASE WHEN ok THEN TRY_CAST(json_extract_string({t}, '$.{key}') AS {typ}) END"


def _volume(t: str) -> str:
    """Integer text as BIGINT; integral numbers spelled with a fraction or an
    exponent too; anything else null (DuckDB's own cast would round)."""
    v = f"json_extract_string({t}, '$.volume')"
    d = f"TRY_CAST({v} AS DOUBLE)"
    return (
        f"CASE WHEN ok THEN CASE WHEN regexp_matches({v}, '^-?[0-9]+$') THEN TRY_CAST({v} AS BIGINT) "
        f"WHEN {d} = floor({d}) AND abs({d}) < 9.223372036854776e18 THEN CAST({d} AS BIGINT) END END"
    )


def _decoded(source: str, text: str, keep: str, extra: tuple[str, ...] = ()) -> str:
    """Rows of ``source`` with ``ok`` and the decoded tick fields."""
    cols = [
        f"{_text(text, 'symbol')} AS symbol",
        f"{_text(text, 'timestamp')} AS ts_text",
        *[f"{_num(text, k, 'DOUBLE')} AS {k}" for k in ("open", "high", "low", "close")],
        f"{_volume(text)} AS volume",
        *[f"{_text(text, k)} AS {k}" for k in extra],
    ]
    return (
        f"SELECT {keep}, ok, {', '.join(cols)} FROM "
        f"(SELECT *, {_OK.format(t=text)} AS ok FROM {source})"
    )


def _utc_wall_clock(statement: str, *columns: str) -> str:
    """Timestamps as UTC wall-clock TIMESTAMP values, the form Spark returns."""
    replace = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replace}) FROM ({statement})"


# Tick time text to an instant; the same grammar as the Spark parser.
_LOCAL = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?$"
_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:\d{2})$"
_PARSE_TIME = (
    f"CASE WHEN regexp_matches(trim(ts_text), '{_LOCAL}') THEN TRY_CAST("
    f"regexp_extract(trim(ts_text), '{_LOCAL}', 1) || 'T' || "
    f"coalesce(nullif(regexp_extract(trim(ts_text), '{_LOCAL}', 2), ''), '00:00:00') || 'Z' AS TIMESTAMPTZ) "
    f"WHEN regexp_matches(trim(ts_text), '{_ZONED}') THEN TRY_CAST(trim(ts_text) AS TIMESTAMPTZ) END"
)

_SILVER_FROM_BRONZE = f"""
SELECT nullif(symbol, '') AS symbol, open, high, low, close, volume, {_PARSE_TIME} AS event_timestamp
FROM (SELECT DISTINCT symbol, ts_text, open, high, low, close, volume
      FROM ({_decoded('bronze_ticks', 'payload', 'payload')}) WHERE ok)
"""

SILVER_FROM_BRONZE = _utc_wall_clock(_SILVER_FROM_BRONZE, "event_timestamp")

BRONZE_REJECTS = f"""
SELECT payload, ingest_ts, ingest_key, route_symbol
FROM ({_decoded('bronze_ticks', 'payload', 'payload, ingest_ts, ingest_key, route_symbol')})
WHERE NOT ok
"""

SILVER_WIDE_FROM_BRONZE = f"""
SELECT nullif(symbol, '') AS symbol, open, high, low, close, volume, {_PARSE_TIME} AS event_timestamp,
       currency, feed, note
FROM (SELECT DISTINCT symbol, ts_text, open, high, low, close, volume, currency, feed, note
      FROM ({_decoded('bronze_ticks', 'payload', 'payload', ('currency', 'feed', 'note'))}) WHERE ok)
"""

SILVER_OF_WATCHED_FROM_BRONZE = f"""
SELECT * FROM ({_SILVER_FROM_BRONZE}) s
WHERE s.symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
"""


def _summary(source: str) -> str:
    return f"""
SELECT symbol, avg(close) AS avg_closing_price, max(high) AS max_high_price,
       min(low) AS min_low_price, count(volume) AS total_records
FROM ({source}) GROUP BY symbol
"""


GOLD_SUMMARY = _summary("SELECT * FROM silver_ticks")
GOLD_SUMMARY_OF_BRONZE = _summary(_SILVER_FROM_BRONZE)
GOLD_SUMMARY_WATCHED = _summary(
    "SELECT * FROM silver_ticks WHERE symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)"
)


def _daily(source: str, date_expr: str, volume: str = "latest", frame: str = "calendar") -> str:
    vol = "last_volume" if volume == "latest" else "sum_volume"
    window = (
        "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW"
        if frame == "calendar"
        else "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    return f"""
WITH r AS (
  SELECT *, {date_expr} AS date,
         row_number() OVER (PARTITION BY symbol, {date_expr}
                            ORDER BY event_timestamp DESC NULLS LAST, volume DESC NULLS LAST,
                                     close DESC NULLS LAST, high DESC NULLS LAST,
                                     low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM ({source}) WHERE event_timestamp IS NOT NULL
), d AS (
  SELECT symbol, date,
         max(CASE WHEN rn = 1 THEN close END) AS daily_close,
         max(high) AS daily_high, min(low) AS daily_low,
         max(CASE WHEN rn = 1 THEN volume END) AS last_volume,
         CAST(sum(volume) AS BIGINT) AS sum_volume
  FROM r GROUP BY symbol, date
)
SELECT symbol, date, daily_close, daily_high, daily_low,
       avg(daily_close) OVER (PARTITION BY symbol ORDER BY date {window}) AS avg_price_7day,
       {vol} AS volume
FROM d
"""


_UTC_DATE = "CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)"

GOLD_DAILY = _daily("SELECT * FROM silver_ticks", _UTC_DATE)
GOLD_DAILY_ROWS_BASIS = _daily("SELECT * FROM silver_ticks", _UTC_DATE, frame="rows")
GOLD_DAILY_NEW_YORK = _daily(
    "SELECT * FROM silver_ticks", "CAST(event_timestamp AT TIME ZONE 'America/New_York' AS DATE)"
)
GOLD_DAILY_SUMMED_VOLUME = _daily("SELECT * FROM silver_ticks", _UTC_DATE, volume="sum")
GOLD_DAILY_EXCHANGE_DATES = _daily(
    "SELECT s.*, w.exchange_tz FROM silver_ticks s JOIN watchlist w ON s.symbol = w.symbol",
    "CAST(timezone(exchange_tz, event_timestamp) AS DATE)",
)
GOLD_DAILY_2026_03_17 = f"SELECT * FROM ({GOLD_DAILY}) WHERE date = DATE '2026-03-17'"

SILVER_OF_WATCHED = """
SELECT symbol, open, high, low, close, volume, event_timestamp FROM silver_ticks
WHERE symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
"""

_LATEST_BAR = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
              ORDER BY bar_time DESC NULLS LAST, Volume DESC NULLS LAST, Close DESC NULLS LAST,
                       High DESC NULLS LAST, Low DESC NULLS LAST, Open DESC NULLS LAST) AS rn
  FROM bar_history {where}) WHERE rn = 1
"""

LATEST_BAR_PER_SYMBOL = (
    "SELECT symbol, bar_time, Open, High, Low, Close, Volume FROM ("
    + _LATEST_BAR.format(where="")
    + ")"
)

WATCHED_LATEST_TICKS = (
    "SELECT symbol, strftime(bar_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || '+00:00' AS timestamp, "
    "Open AS open, High AS high, Low AS low, Close AS close, CAST(trunc(Volume) AS BIGINT) AS volume FROM ("
    + _LATEST_BAR.format(where="WHERE symbol IN (SELECT symbol FROM watchlist)")
    + ") WHERE Volume IS NOT NULL AND NOT lower(CAST(Volume AS VARCHAR)) LIKE '%nan'"
)

WATCHLIST_COVERAGE = (
    "SELECT w.symbol, coalesce(c.bars, 0) AS bars, l.bar_time AS latest_bar_time, "
    "CASE WHEN c.bars IS NULL THEN 'no_bars' WHEN l.Volume IS NULL OR lower(CAST(l.Volume AS VARCHAR)) LIKE '%nan' THEN 'unusable_volume' "
    "ELSE 'ok' END AS status FROM watchlist w "
    "LEFT JOIN (SELECT symbol, count(*) AS bars FROM bar_history GROUP BY symbol) c ON w.symbol = c.symbol "
    "LEFT JOIN (" + _LATEST_BAR.format(where="") + ") l ON w.symbol = l.symbol"
)

DECODED_TOPIC = f"""
SELECT "partition", "offset", symbol, ts_text AS timestamp, open, high, low, close, volume, NOT ok AS malformed
FROM ({_decoded("(SELECT *, try(decode(value)) AS body FROM tick_topic)", 'body', '"partition", "offset"')})
"""

GOLD_SUMMARY_OF_TOPIC = _summary(
    f"""SELECT nullif(symbol, '') AS symbol, open, high, low, close, volume FROM (
  SELECT DISTINCT symbol, ts_text, open, high, low, close, volume FROM ({_decoded(
        "(SELECT *, try(decode(value)) AS body FROM tick_topic)", 'body', 'body')}) WHERE ok)"""
)

LATEST_SILVER_TICK = """
SELECT symbol, open, high, low, close, volume, event_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
              ORDER BY event_timestamp DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
                       high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM silver_ticks WHERE event_timestamp IS NOT NULL) WHERE rn = 1
"""

TOPIC_LATEST_TICKS = LATEST_SILVER_TICK.replace(
    "FROM silver_ticks",
    f"""FROM (SELECT nullif(symbol, '') AS symbol, open, high, low, close, volume, {_PARSE_TIME} AS event_timestamp FROM ({_decoded(
        "(SELECT *, try(decode(value)) AS body FROM tick_topic)", 'body', 'body')}) WHERE ok)""",
)

BRONZE_COUNTS_BY_ROUTE = """
SELECT route_symbol, count(*) AS messages, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM bronze_ticks GROUP BY route_symbol
"""

BRONZE_DUPLICATE_REPORT = f"""
WITH d AS ({_decoded('bronze_ticks', 'payload', 'route_symbol')}),
landed AS (SELECT route_symbol, count(*) AS landed, count(*) FILTER (WHERE NOT ok) AS rejected
           FROM d GROUP BY route_symbol),
recs AS (SELECT route_symbol, count(*) AS records FROM (
           SELECT DISTINCT route_symbol, symbol, ts_text, open, high, low, close, volume FROM d WHERE ok)
         GROUP BY route_symbol)
SELECT l.route_symbol, l.landed, l.rejected, coalesce(r.records, 0) AS records,
       l.landed - l.rejected - coalesce(r.records, 0) AS duplicates
FROM landed l LEFT JOIN recs r ON l.route_symbol = r.route_symbol
"""

# DuckDB's isnan misses some NaN bit patterns found in Parquet files, so here
# NaN is recognised by its text ('nan' or '-nan').
SNAPSHOT_TIME_COLLISIONS = """
WITH k AS (SELECT * FROM silver_ticks WHERE symbol IS NOT NULL AND event_timestamp IS NOT NULL),
v AS (SELECT symbol, event_timestamp, count(*) AS variants, min(CASE WHEN NOT lower(CAST(c AS VARCHAR)) LIKE '%nan' THEN c END) AS min_close,
             max(CASE WHEN NOT lower(CAST(c AS VARCHAR)) LIKE '%nan' THEN c END) AS max_close
      FROM (SELECT DISTINCT symbol, open, high, low, close AS c, volume, event_timestamp FROM k)
      GROUP BY symbol, event_timestamp),
n AS (SELECT symbol, event_timestamp, count(*) AS rows FROM k GROUP BY symbol, event_timestamp)
SELECT v.symbol, v.event_timestamp, v.variants, n.rows, v.min_close, v.max_close
FROM v JOIN n ON v.symbol = n.symbol AND v.event_timestamp = n.event_timestamp
WHERE v.variants >= 2
"""

SILVER_PREVIEW = """
SELECT symbol, open, high, low, close, volume, event_timestamp FROM silver_ticks
ORDER BY symbol ASC NULLS FIRST, event_timestamp ASC NULLS FIRST, open ASC NULLS FIRST, high ASC NULLS FIRST,
         low ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST
LIMIT 20
"""


# Results with timestamps, given as UTC wall-clock values.
BRONZE_REJECTS = _utc_wall_clock(BRONZE_REJECTS, "ingest_ts")
SILVER_WIDE_FROM_BRONZE = _utc_wall_clock(SILVER_WIDE_FROM_BRONZE, "event_timestamp")
SILVER_OF_WATCHED_FROM_BRONZE = _utc_wall_clock(SILVER_OF_WATCHED_FROM_BRONZE, "event_timestamp")
SILVER_OF_WATCHED = _utc_wall_clock(SILVER_OF_WATCHED, "event_timestamp")
LATEST_BAR_PER_SYMBOL = _utc_wall_clock(LATEST_BAR_PER_SYMBOL, "bar_time")
WATCHLIST_COVERAGE = _utc_wall_clock(WATCHLIST_COVERAGE, "latest_bar_time")
LATEST_SILVER_TICK = _utc_wall_clock(LATEST_SILVER_TICK, "event_timestamp")
TOPIC_LATEST_TICKS = _utc_wall_clock(TOPIC_LATEST_TICKS, "event_timestamp")
BRONZE_COUNTS_BY_ROUTE = _utc_wall_clock(BRONZE_COUNTS_BY_ROUTE, "first_ingest_ts", "last_ingest_ts")
SNAPSHOT_TIME_COLLISIONS = _utc_wall_clock(SNAPSHOT_TIME_COLLISIONS, "event_timestamp")
SILVER_PREVIEW = _utc_wall_clock(SILVER_PREVIEW, "event_timestamp")

BRONZE_LANDING_LAG = f"""
WITH t AS (
  SELECT route_symbol, (epoch_us(ingest_ts) - epoch_us({_PARSE_TIME})) / 1e6 AS lag
  FROM ({_decoded('bronze_ticks', 'payload', 'route_symbol, ingest_ts')}) WHERE ok
)
SELECT route_symbol, count(*) AS timed_rows, count(*) FILTER (WHERE lag > 43200) AS late_rows,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds
FROM t WHERE lag IS NOT NULL GROUP BY route_symbol
"""

# A null body counts as one distinct body, as Spark groups it.
TOPIC_PARTITION_OFFSETS = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT value)
         - (CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN 1 ELSE 0 END) AS repeated_values
FROM tick_topic GROUP BY topic, "partition"
"""

_WATCHED = "symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)"
_BAR_TICKS = f"""
SELECT * FROM (SELECT symbol, bar_time AS event_timestamp, Open AS open, High AS high, Low AS low, Close AS close,
                      TRY_CAST(trunc(Volume) AS BIGINT) AS volume
               FROM bar_history WHERE {_WATCHED})
WHERE volume IS NOT NULL
"""
GOLD_DAILY_OF_HISTORY = _daily(f"SELECT DISTINCT * FROM ({_BAR_TICKS})", _UTC_DATE)

SILVER_COMPACTED = _utc_wall_clock("SELECT * REPLACE (nullif(symbol, '') AS symbol) FROM silver_ticks", "event_timestamp")

SILVER_OF_BOTH_LANDINGS = _utc_wall_clock(
    _SILVER_FROM_BRONZE.replace(
        "FROM bronze_ticks", "FROM (SELECT payload FROM bronze_ticks UNION ALL SELECT decode(value) FROM tick_topic)"
    ),
    "event_timestamp",
)

SILVER_RECONCILED = f"""
SELECT coalesce(s.symbol, p.symbol) AS symbol, coalesce(s.date, p.date) AS date, s.daily_close AS silver_close,
       s.volume AS silver_volume, p.daily_close AS provider_close, p.volume AS provider_volume,
       CASE WHEN s.symbol IS NULL THEN 'missing' WHEN p.symbol IS NULL THEN 'extra'
            WHEN s.daily_close IS NOT DISTINCT FROM p.daily_close AND s.volume IS NOT DISTINCT FROM p.volume THEN 'same'
            ELSE 'differs' END AS status
FROM ({_daily(f"SELECT * FROM silver_ticks WHERE {_WATCHED}", _UTC_DATE)}) s
FULL JOIN ({_daily(_BAR_TICKS, _UTC_DATE)}) p ON s.symbol = p.symbol AND s.date = p.date
"""

# DuckDB takes isnan for false where a Parquet file's statistics, which leave NaN out, know a greatest value.
_NOT_FINITE = "CAST({0} AS VARCHAR) IN ('nan', 'inf', '-inf')"
_PRICE_FAILS = " OR ".join(f"{p} IS NULL OR {_NOT_FINITE.format(p)} OR {p} <= 0" for p in ("open", "high", "low", "close"))
_RANGE_FAILS = " OR ".join(
    f"coalesce({a} < {b} AND CAST({a} AS VARCHAR) <> 'nan' AND CAST({b} AS VARCHAR) <> 'nan', false)"
    for a, b in (("high", "low"), ("open", "low"), ("close", "low"), ("high", "open"), ("high", "close"))
)
SILVER_QUARANTINE = f"""
SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp) FROM (
  SELECT *, symbol IS NULL OR symbol = '' AS no_symbol, event_timestamp IS NULL AS no_time,
         volume IS NULL OR volume < 0 AS bad_volume, {_PRICE_FAILS} AS bad_price, {_RANGE_FAILS} AS bad_range
  FROM silver_ticks)
WHERE no_symbol OR no_time OR bad_volume OR bad_price OR bad_range
"""

GOLD_SYMBOL_RISK = f"""
SELECT symbol, count(*) AS days, stddev_samp(change) AS volatility, max(fall) AS max_drawdown
FROM (SELECT symbol, ln(daily_close / lag(daily_close) OVER w) AS change, 1 - daily_close / max(daily_close) OVER w AS fall
      FROM ({GOLD_DAILY}) WHERE daily_close > 0 AND NOT {_NOT_FINITE.format('daily_close')}
      WINDOW w AS (PARTITION BY symbol ORDER BY date))
GROUP BY symbol
"""

GOLD_RETURN_CORRELATION = f"""
WITH r AS (
  SELECT * FROM (SELECT symbol, date, ln(daily_close / lag(daily_close) OVER (PARTITION BY symbol ORDER BY date)) AS change
                 FROM ({GOLD_DAILY}) WHERE {_WATCHED} AND daily_close > 0 AND NOT {_NOT_FINITE.format('daily_close')})
  WHERE change IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 3
"""

_FIRST_SILVER = _SILVER_FROM_BRONZE.replace("FROM bronze_ticks", "FROM (SELECT * FROM bronze_ticks WHERE ingest_ts < TIMESTAMPTZ '2026-06-10 15:00:00+00')")
GOLD_DAILY_CHANGES = f"""
SELECT b.symbol, b.date, CASE WHEN a.date IS NULL THEN 'new' ELSE 'corrected' END AS change, a.daily_close AS old_close,
       b.daily_close AS new_close, a.volume AS old_volume, b.volume AS new_volume
FROM ({_daily(_SILVER_FROM_BRONZE, _UTC_DATE)}) b
LEFT JOIN ({_daily(_FIRST_SILVER, _UTC_DATE)}) a ON a.symbol IS NOT DISTINCT FROM b.symbol AND a.date = b.date
WHERE a.date IS NULL OR a.daily_close IS DISTINCT FROM b.daily_close OR a.volume IS DISTINCT FROM b.volume
"""
