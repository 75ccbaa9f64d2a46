"""Time variables of a run and zone-independent epoch conversions.

Raw tables store times as timestamps without zone, epoch seconds or epoch milliseconds.
The conversions below use only integer arithmetic and TIMESTAMP_NTZ, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MS_PER_DAY = 86_400_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ntz(col) -> Column:
    return F.timestamp_add("SECOND", _c(col), F.expr(EPOCH_NTZ))


def epoch_ms_to_ntz(col) -> Column:
    return F.timestamp_add("MILLISECOND", _c(col), F.expr(EPOCH_NTZ))


def ntz_to_epoch_ms(col) -> Column:
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), _c(col))


def date_to_epoch_ms(col) -> Column:
    return F.datediff(_c(col), F.lit(dt.date(1970, 1, 1))).cast("bigint") * F.lit(MS_PER_DAY)


def epoch_ms_to_date(col) -> Column:
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(_c(col) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_epoch_seconds(col) -> Column:
    """Hour of day (0-23, UTC) of an epoch-seconds value."""
    return F.floor(F.pmod(_c(col), F.lit(86_400)) / F.lit(3_600)).cast("int")


def _to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)
    return dt.datetime.fromisoformat(str(value))


def time_vars(start, end, execution_time=None) -> dict[str, object]:
    """Python values describing one run's interval, by name.

    ``start``/``end`` bound the interval (``end`` inclusive for dates, like a business
    day range); ``execution_time`` defaults to the end. For each of ``start``, ``end``
    and ``execution`` (alias ``latest``) the dict holds ``_dt`` (datetime), ``_dtntz``,
    ``_date``, ``_ds`` (YYYY-MM-DD), ``_ts`` (ISO text), ``_tstz`` (ISO text with +00:00),
    ``_epoch`` (seconds), ``_millis`` and ``_hour``. Pass them to ``spark.sql(args=...)``
    or wrap them in ``F.lit``.
    """
    values = {"start": _to_datetime(start), "end": _to_datetime(end)}
    if isinstance(end, dt.date) and not isinstance(end, dt.datetime):
        # an inclusive end date means the last microsecond of that day
        values["end"] = values["end"] + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
    values["execution"] = _to_datetime(execution_time) if execution_time is not None else values["end"]
    out: dict[str, object] = {}
    for name, v in values.items():
        epoch = (v - dt.datetime(1970, 1, 1)).total_seconds()
        entries = {
            "dt": v,
            "dtntz": v,
            "date": v.date(),
            "ds": v.date().isoformat(),
            "ts": v.isoformat(sep=" "),
            "tstz": v.isoformat(sep=" ") + "+00:00",
            "epoch": int(epoch),
            "millis": int(epoch * 1000),
            "hour": v.hour,
        }
        for suffix, value in entries.items():
            out[f"{name}_{suffix}"] = value
            if name == "execution":
                out[f"latest_{suffix}"] = value
    return out


def typed_bound(value, like: str):
    """Cast a bound to the type of a time column: date, timestamp_ntz, string ds or epoch ms."""
    v = _to_datetime(value)
    if like == "date":
        return v.date()
    if like in ("timestamp_ntz", "timestamp"):
        return v
    if like == "string":
        return v.date().isoformat()
    if like in ("bigint", "int"):
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    raise ValueError(f"unsupported time column type {like!r}")
