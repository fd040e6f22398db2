"""Ordering keys for "latest" picks.

A bar or tick is later than another when it is greater by time, then by
volume, then close, high, low and open. Spark compares struct fields left to
right with nulls lowest and NaN above every number, which is exactly that
rule, so ``max(struct(key..., payload...))`` picks the latest row in one
aggregate that combines partially before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tie-break order of tick columns after the time: volume, then prices.
TICK_TIE_BREAK = ("volume", "close", "high", "low", "open")
# The same order for the provider's bar columns.
BAR_TIE_BREAK = ("Volume", "Close", "High", "Low", "Open")


def latest_first_key(time_col: str, tie_break: tuple[str, ...], *carry: str) -> Column:
    """Struct whose maximum is the latest row; ``carry`` adds more columns to
    copy out of that row (they never decide ties that matter, because rows
    equal in the ordering columns are the same bar)."""
    names = [time_col, *tie_break]
    names += [c for c in carry if c not in names]
    return F.struct(*[F.col(n) for n in names])
