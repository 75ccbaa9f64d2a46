"""How often something happened in a stretch of time before each of many moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import running_max, running_sum

HOUR_US = 3_600_000_000


def recent_events(moments: DataFrame, events: DataFrame, key: str, length: int, bucket: int = HOUR_US) -> DataFrame:
    """``id, n, latest`` of each of ``moments`` before which there were events of its ``key``.

    ``moments`` has ``id``, ``key`` and ``at``; ``events`` has ``key`` and ``at``, both in
    the same unit. Events count from ``at - length`` to ``at``, both included. Null keys
    match nothing.

    Nothing is joined: the events of a key are counted up along time, and a moment's
    number is the count at its end less the count before its start. Time is cut into
    buckets that are counted up apart, so a key with very many events is spread over
    tasks and never compared with each of its moments.
    """
    number = F.lit(None).cast("bigint")
    marks = events.where(F.col(key).isNotNull()).select(key, "at", F.lit(1).alias("place"), number.alias("id"), F.lit(1).alias("n"), F.col("at").alias("seen"))
    ends = F.inline(F.array(F.struct((F.col("at") - length).alias("at"), F.lit(0).alias("place")), F.struct("at", F.lit(2).alias("place"))))
    asked = moments.where(F.col(key).isNotNull()).select(key, "id", ends)
    asked = asked.select(key, "at", "place", "id", F.lit(0).alias("n"), number.alias("seen"))
    order = ["at", "place"]  # at the same moment: a stretch's start, events, a stretch's end
    counted = running_sum(marks.unionByName(asked), [key], order, "at", bucket, "n", "total")
    counted = running_max(counted, [key], order, "at", bucket, "seen", "latest")
    sides = counted.where("id is not null").groupBy("id").agg(
        F.sum(F.when(F.col("place") == 2, F.col("total")).otherwise(-F.col("total"))).alias("n"), F.max("latest").alias("latest")
    )
    return sides.where("n > 0")
