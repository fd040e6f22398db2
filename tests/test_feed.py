import datetime as dt
from barlake.operators.latest import latest_bar_per_symbol
from barlake.schemas import BAR_HISTORY

UTC = dt.timezone.utc


def _bars(spark):
    # Made-up provider bars: Open, High and Low equal Close.
    rows = [
        ("QORB", dt.datetime(2026, 3, 16, tzinfo=UTC), 194.0, 100.0),
        ("QORB", dt.datetime(2026, 3, 17, tzinfo=UTC), 196.0, 200.9),
        ("QORB", dt.datetime(2026, 3, 17, tzinfo=UTC), 196.0, 200.9),
        ("VELN", dt.datetime(2026, 3, 16, tzinfo=UTC), 400.0, 300.0),
        ("VELN", dt.datetime(2026, 3, 17, tzinfo=UTC), 402.0, float("nan")),
        ("WIMO", dt.datetime(2026, 3, 17, tzinfo=UTC), 250.0, 400.0),
        ("qorb", dt.datetime(2026, 3, 18, tzinfo=UTC), 1.0, 1.0),
    ]
    return spark.createDataFrame([(s, t, c, c, c, c, v) for s, t, c, v in rows], BAR_HISTORY)


def _watchlist(spark):
    return spark.createDataFrame(
        [(s, "America/New_York") for s in ("QORB", "TRUX", "VELN", "DAPI")], "symbol string, exchange_tz string"
    )


def test_ties_on_time_are_broken_by_volume_then_prices(spark):
    t = dt.datetime(2026, 3, 17, tzinfo=UTC)
    rows = [("X", t, 1.0, 1.0, 1.0, 5.0, 10.0), ("X", t, 1.0, 1.0, 1.0, 1.0, 20.0), ("X", t, 9.0, 9.0, 9.0, 9.0, None)]
    bars = spark.createDataFrame(rows, BAR_HISTORY)
    assert latest_bar_per_symbol(bars).first().Volume == 20.0
    rows.append(("X", t, 1.0, 1.0, 1.0, 0.0, float("nan")))
    latest = latest_bar_per_symbol(spark.createDataFrame(rows, BAR_HISTORY)).first()
    assert latest.Close == 0.0
