"""Sessions of events against a plain walk over them in order."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.sessions import with_session_start


def test_sessions_cut_only_by_long_pauses(spark):
    draw = random.Random(7)
    start = dt.datetime(1969, 12, 30, 22)
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), start + dt.timedelta(minutes=10 * draw.randrange(900))) for i in range(600)]
    rows += [(600, 9, start), (601, 9, start + dt.timedelta(minutes=30)), (602, 9, start + dt.timedelta(minutes=60, microseconds=1))]
    expected, before, opened = {}, {}, {}
    for i, device, at in sorted(rows, key=lambda r: (r[2], r[0])):
        if device not in before or at - before[device] > dt.timedelta(minutes=30):
            opened[device] = at
        before[device] = at
        expected[i] = opened[device]
    assert [expected[i] for i in (600, 601, 602)] == [start, start, rows[-1][2]]
    odd = [(700, None, start), (701, 1, None)]
    taps = spark.createDataFrame(rows + odd, "tap_id long, device_id long, tapped_at timestamp_ntz")
    found = with_session_start(taps, "device_id", "tapped_at", "tap_id").select("tap_id", "session_start")
    assert dict(map(tuple, found.collect())) == expected
