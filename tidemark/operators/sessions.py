"""Sessions: events of one key that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timevars import EPOCH_NTZ
from tidemark.operators.ordered import previous_value, running_max

DAY_US = 86_400_000_000


def with_session_start(events: DataFrame, key: str, at: str, event_id: str, pause_minutes: int = 30) -> DataFrame:
    """Add ``session_start``: the time of the first event of the session that each event is in.

    Events of a key are in one session while each follows the one before by at most
    ``pause_minutes``; midnight cuts nothing. A key's events are looked at day by day and
    joined by the days' last times, so a key with very many events is spread over tasks.
    Rows without a key or a time have no session and are left out.
    """
    us = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(at))
    timed = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("__at", us)
    order = ["__at", event_id]
    timed = previous_value(timed, [key], order, "__at", DAY_US, "__before")
    opens = F.col("__before").isNull() | (F.col("__at") - F.col("__before") > pause_minutes * 60_000_000)
    timed = running_max(timed, [key], order, "__at", DAY_US, F.when(opens, F.col("__at")), "__start")
    return timed.withColumn("session_start", F.timestamp_add("MICROSECOND", "__start", F.expr(EPOCH_NTZ))).drop("__at", "__before", "__start")
