"""Choosing the labelled documents a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls in the fold kept for evaluation (a null id never does)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, learn: Column | str | None = None) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, chosen by a hash of the id.

    Labels outside 0 to 1 and null labels are left out; several labels of one
    document count once, by their mean. The chosen ids are few enough, by the
    bound, to be sent to every task that scans the documents.
    """
    known = labels.filter(F.col(label).between(0, 1) & F.col("doc_id").isNotNull())
    known = known.filter(learn) if learn is not None else known
    known = known.groupBy("doc_id").agg(F.avg(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
