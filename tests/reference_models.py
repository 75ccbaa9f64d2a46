"""Plain-Python reference implementations used to check the Spark operators.

They follow the documented semantics literally (loop over loads, scan over time
points) on small inputs collected from the test tables; they are test oracles only.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

EPOCH = dt.datetime(1970, 1, 1)


def _key_none_low(v):
    return (v is not None, v if v is not None else 0)


def dedupe_extract(rows):
    """Per customer: latest updated_at (NULL lowest), then greatest status (NULL lowest)."""
    best = {}
    for r in rows:
        k = r["customer_id"]
        rank = (_key_none_low(r["updated_at"]), _key_none_low(r["status"]))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def scd2_by_time(feed_rows, hard_deletes=False):
    """History built by loading every extract in order."""
    extracts = sorted({r["extracted_at"] for r in feed_rows})
    by_extract = defaultdict(list)
    for r in feed_rows:
        by_extract[r["extracted_at"]].append(r)
    history = []  # dicts: customer_id, status, updated_at, valid_from, valid_to
    open_rows = {}
    for e in extracts:
        batch = dedupe_extract(by_extract[e])
        for k, r in batch.items():
            o = open_rows.get(k)
            if o is not None:
                if r["updated_at"] is not None and o["updated_at"] is not None and r["updated_at"] > o["updated_at"]:
                    o["valid_to"] = r["updated_at"]
                    n = dict(customer_id=k, status=r["status"], updated_at=r["updated_at"], valid_from=r["updated_at"], valid_to=None)
                    history.append(n)
                    open_rows[k] = n
            else:
                closed = [h["valid_to"] for h in history if h["customer_id"] == k]
                if closed:
                    last = max(closed)
                    vf = max(last, r["updated_at"]) if r["updated_at"] is not None else last
                else:
                    vf = EPOCH
                n = dict(customer_id=k, status=r["status"], updated_at=r["updated_at"], valid_from=vf, valid_to=None)
                history.append(n)
                open_rows[k] = n
        if hard_deletes:
            for k in list(open_rows):
                if k not in batch:
                    open_rows[k]["valid_to"] = e
                    del open_rows[k]
    return [(h["customer_id"], h["status"], h["updated_at"], h["valid_from"], h["valid_to"]) for h in history]


def scd2_by_column(feed_rows):
    """History versioned on status changes, stamped with the extract time."""
    extracts = sorted({r["extracted_at"] for r in feed_rows})
    by_extract = defaultdict(list)
    for r in feed_rows:
        by_extract[r["extracted_at"]].append(r)
    history, open_rows = [], {}
    for i, e in enumerate(extracts):
        batch = dedupe_extract(by_extract[e])
        for k, r in batch.items():
            o = open_rows.get(k)
            if o is None:
                n = dict(customer_id=k, status=r["status"], updated_at=r["updated_at"], valid_from=EPOCH if i == 0 else e, valid_to=None)
                history.append(n)
                open_rows[k] = n
            elif o["status"] != r["status"]:
                o["valid_to"] = e
                n = dict(customer_id=k, status=r["status"], updated_at=r["updated_at"], valid_from=e, valid_to=None)
                history.append(n)
                open_rows[k] = n
    return [(h["customer_id"], h["status"], h["updated_at"], h["valid_from"], h["valid_to"]) for h in history]


def merge_ranges(ranges):
    out = []
    for s, e in sorted(ranges):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [tuple(x) for x in out]


def compact(records):
    """records: (key, start, end, created, removed) -> {key: merged covered ranges}."""
    per_key = defaultdict(list)
    for k, s, e, c, rm in records:
        if e > s:
            per_key[k].append((s, e, c, rm))
    out = {}
    for k, recs in per_key.items():
        bounds = sorted({b for s, e, _, _ in recs for b in (s, e)})
        covered = []
        for a, b in zip(bounds, bounds[1:]):
            cands = [(c, rm) for s, e, c, rm in recs if s <= a < e]
            if cands and not max(cands)[1]:
                covered.append((a, b))
        out[k] = merge_ranges(covered)
    return out


def missing(coverage, keys, start, end, unit, lookback=0):
    n = -(-(end - start) // unit)
    out = []
    for k in keys:
        cov = coverage.get(k, [])
        miss = []
        for i in range(n):
            bs, be = start + i * unit, min(start + (i + 1) * unit, end)
            miss.append(not any(s <= bs and be <= e for s, e in cov))
        if not any(miss):
            continue
        for i in range(n):
            if miss[i] or (lookback and (i + lookback >= n or miss[i + lookback])):
                out.append((k, start + i * unit, min(start + (i + 1) * unit, end)))
    return out
