"""Restricting a table to a list of symbols.

A symbol list (a watchlist) is configuration, but nothing bounds it, so it
is broadcast only after its size is checked; a longer list takes an ordinary
shuffle join. Against a table partitioned by symbol the broadcast side also
drives dynamic partition pruning, so only the listed partitions are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest symbol list that is broadcast to every task.
BROADCAST_SYMBOL_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_SYMBOL_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of the (small) input.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def symbol_list(watchlist: DataFrame) -> DataFrame:
    """Distinct non-null symbols of a list, as a one-column DataFrame."""
    return watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def only_symbols(df: DataFrame, watchlist: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose symbol equals a listed symbol exactly; null never
    matches. Repeated rows are kept."""
    listed = bounded_broadcast(symbol_list(watchlist).withColumnRenamed("symbol", column))
    return df.join(listed, on=column, how="left_semi")
