"""Keyed-table jobs against a plain-Python statement of the same rules."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import brute
from compare import assert_same_rows, rows_of
from keyforge.operators import keyed, records
from keyforge.plans import records as rec
from keyforge.sources.records import read_archived_records

WHICH = ["tables", "odd_tables"]


def _log(d):
    return pq.read_table(os.path.join(d, "record_log.parquet")).to_pylist()


def _accepted(d, render=False):
    """Distinct accepted records: identity -> (order, kv_key, kv_value)."""
    out = {}
    for r in _log(d):
        k, v, reason = brute.parse(r["value"])
        if reason is None:
            if render:
                k, v = brute.render_text(k), brute.render_text(v)
            ident = (r["topic"], r["partition"], r["offset"])
            out[ident] = ((r["timestamp"], r["topic"], r["partition"], r["offset"]), k, v)
    return out


def _latest(acc):
    best = {}
    for order, k, v in acc.values():
        if k not in best or order > best[k][0]:
            best[k] = (order, v)
    return {k: v for k, (o, v) in best.items()}


def _lenient_keys(d):
    """Keys that a value with text after its object could touch if accepted."""
    import json

    keys = set()
    for r in _log(d):
        t = brute.decode(r["value"])
        if t is None or brute.parse(r["value"])[2] != "malformed_json" or not brute.lenient_prefix(t):
            continue
        doc, _ = json.JSONDecoder().raw_decode(t.lstrip())
        if "id" in doc:
            keys.add(brute.json_text(doc["id"]))
    return keys


def _check_latest(got_rows, want, skip):
    got = {k: v for k, v in got_rows}
    assert set(got) - skip == set(want) - skip
    for k, v in want.items():
        if k in skip:
            continue
        assert brute.same_json(got[k], v), (k, got[k], v)
        if v.startswith('"'):
            assert got[k] == v


@pytest.mark.parametrize("which", WHICH)
def test_latest_by_key(spark, request, which):
    d = request.getfixturevalue(which)
    want = _latest(_accepted(d))
    _check_latest(rows_of(rec.latest_by_key(spark, d)), want, _lenient_keys(d))


@pytest.mark.parametrize("which", WHICH)
def test_kv_with_stats(spark, request, which):
    d = request.getfixturevalue(which)
    acc = _accepted(d)
    skip = _lenient_keys(d)
    by_key = collections.defaultdict(list)
    for order, k, v in acc.values():
        by_key[k].append((order, v))
    got = {r[0]: r for r in rows_of(rec.kv_with_stats(spark, d))}
    for k, recs in by_key.items():
        if k in skip:
            continue
        recs.sort()
        row = got[k]
        assert row[2] == len(recs)
        assert row[3] == recs[0][0][0].replace(tzinfo=None)
        assert row[4] == recs[-1][0][0].replace(tzinfo=None)
        assert brute.same_json(row[1], recs[-1][1])


@pytest.mark.parametrize("which", WHICH)
def test_hot_keys_topk(spark, request, which):
    d = request.getfixturevalue(which)
    counts = collections.Counter(k for _, k, _ in _accepted(d).values())
    skip = _lenient_keys(d)
    got = rows_of(rec.hot_keys_topk(spark, d))
    assert len(got) == min(10, len(counts))
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    order = [(-r[2], r[1].encode("utf-8")) for r in got]
    assert order == sorted(order)
    for _, k, n in got:
        assert n == counts[k] or (k in skip and n >= counts[k])
    cutoff = got[-1][2]
    shown = {r[1] for r in got}
    for k, n in counts.items():
        if n > cutoff and k not in skip:
            assert k in shown


@pytest.mark.parametrize("which", WHICH)
def test_change_log_with_small_buckets(spark, request, which):
    """Buckets of one minute force most predecessors to come from earlier buckets."""
    d = request.getfixturevalue(which)
    acc = _accepted(d)
    skip = _lenient_keys(d)
    by_key = collections.defaultdict(list)
    for ident, (order, k, v) in acc.items():
        by_key[k].append((order, v))
    want = []
    for k, recs in by_key.items():
        if k in skip:
            continue
        recs.sort()
        prev = None
        for order, v in recs:
            if prev is None or not brute.same_json(prev, v):
                want.append((k, order[1], order[2], order[3]))
            prev = v
    rl = read_archived_records(spark, os.path.join(d, "record_log.parquet"))
    for bucket in (60, 3600):
        got = keyed.change_log(records.accepted_records(rl), bucket_seconds=bucket)
        got = [r[:4] for r in rows_of(got) if r[0] not in skip]
        assert_same_rows(got, want)


@pytest.mark.parametrize("which", WHICH)
def test_kv_diff_and_merge(spark, request, which):
    d = request.getfixturevalue(which)
    new = _latest(_accepted(d))
    skip = _lenient_keys(d)
    snap = {r["kv_key"]: r["kv_value"] for r in pq.read_table(os.path.join(d, "kv_snapshot.parquet")).to_pylist()}
    diff = {r[0]: r for r in rows_of(rec.kv_diff(spark, d))}
    merged = {r[0]: r for r in rows_of(rec.kv_merge_snapshot(spark, d))}
    assert set(diff) - skip == (set(snap) | set(new)) - skip
    for k in (set(snap) | set(new)) - skip:
        if k in snap and k in new:
            change = "unchanged" if brute.same_json(snap[k], new[k]) else "updated"
        elif k in new:
            change = "added"
        else:
            change = "kept"
        assert diff[k][3] == change, (k, diff[k], snap.get(k), new.get(k))
        if k in new:
            assert merged[k][2] == "stream" and brute.same_json(merged[k][1], new[k])
        else:
            assert merged[k] == (k, snap[k], "snapshot")


@pytest.mark.parametrize("which", WHICH)
def test_kv_lookup(spark, request, which):
    d = request.getfixturevalue(which)
    new = _latest(_accepted(d))
    skip = _lenient_keys(d)
    reqs = pq.read_table(os.path.join(d, "lookup_requests.parquet")).to_pylist()
    got = {r[0]: r for r in rows_of(rec.kv_lookup(spark, d))}
    assert len(got) == len(reqs)
    for q in reqs:
        k = q["kv_key"]
        if k in skip:
            continue
        row = got[q["request_id"]]
        assert row[1] == k
        want = new.get(k) if k is not None else None
        assert (row[2] is None and want is None) or brute.same_json(row[2], want)


@pytest.mark.parametrize("which", WHICH)
def test_topic_counts_and_shapes(spark, request, which):
    d = request.getfixturevalue(which)
    log = _log(d)
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for r in log:
        reason = brute.parse(r["value"])[2]
        c = counts[r["topic"]]
        c[0] += 1
        c[1 if reason is None else 2] += 1
    got = {r[0]: r[1:] for r in rows_of(rec.topic_counts(spark, d))}
    lenient = collections.Counter(
        r["topic"] for r in log
        if r["value"] is not None and brute.parse(r["value"])[2] == "malformed_json" and brute.lenient_prefix(brute.decode(r["value"]))
    )
    for t, (n, a, j) in counts.items():
        assert got[t][0] == n
        assert a <= got[t][1] <= a + lenient[t]
        assert got[t][1] + got[t][2] == n


@pytest.mark.parametrize("which", WHICH)
def test_dead_letter_counts(spark, request, which):
    import datetime as dt

    d = request.getfixturevalue(which)
    want, loose = collections.Counter(), collections.Counter()
    for r in _log(d):
        reason = brute.parse(r["value"])[2]
        hour = r["timestamp"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        if reason is not None:
            want[(r["topic"], reason, hour)] += 1
            if reason == "malformed_json" and brute.lenient_prefix(brute.decode(r["value"])):
                loose[(r["topic"], reason, hour)] += 1
    got = {(t[0], t[1], t[2]): t[3] for t in rows_of(rec.dead_letter_counts(spark, d))}
    for k, n in want.items():
        assert n - loose[k] <= got.get(k, 0) <= n
    assert set(got) <= set(want)
