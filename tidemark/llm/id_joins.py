"""Joins of whole documents with lists of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that are sent to every task at most (8 MB); beyond that, documents are shuffled.
SENT_IDS = 1_000_000


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``ids`` on doc_id ("left_semi" or "left_anti").

    The ids are counted first. Few enough go to every task, which spares a shuffle of all
    texts; more are joined by a shuffle of both sides, with the same result.
    """
    ids = ids.select("doc_id")
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", how)
