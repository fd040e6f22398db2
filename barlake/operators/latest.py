"""Latest row per key.

``max(struct(order..., rest...))`` per group is an ordinary aggregate: each
map task keeps one candidate per key before the shuffle, so a symbol that
holds a third of the rows costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.order import BAR_TIE_BREAK, TICK_TIE_BREAK, latest_first_key

_PICK = "_latest"


def latest_per_key(df: DataFrame, keys: list[str], time_col: str, tie_break: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest by ``time_col`` then ``tie_break``, nulls
    lowest and NaN highest. All columns are copied from that row."""
    carry = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max(latest_first_key(time_col, tie_break, *carry)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in carry]).select(*df.columns)


def latest_bar_per_symbol(bars: DataFrame) -> DataFrame:
    """Each symbol's latest provider bar: greatest ``bar_time``, then Volume,
    Close, High, Low, Open. Unusable volumes are kept here."""
    return latest_per_key(bars, ["symbol"], "bar_time", BAR_TIE_BREAK)


def latest_tick_per_symbol(silver: DataFrame) -> DataFrame:
    """Each symbol's most recent silver snapshot (rows with a time only)."""
    return latest_per_key(silver.where(F.col("event_timestamp").isNotNull()), ["symbol"], "event_timestamp", TICK_TIE_BREAK)
