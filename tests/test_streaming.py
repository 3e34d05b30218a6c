"""Streaming jobs over record files delivered in several micro-batches."""

import datetime as dt
import os

import pytest

from keyforge.operators.keyed import latest_by_key
from keyforge.operators.records import accepted_records
from keyforge.sinks.tables import read_batches, write_batch
from keyforge.sources.records import RECORD_SCHEMA, Subscription, read_archived_stream
from keyforge.streaming import stateful
from keyforge.streaming.micro_batch import run_until_done, start_micro_batches

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rec(topic, offset, second, key_id, name, partition=0):
    value = None if key_id is None else ('{"id":"%s","name":"%s"}' % (key_id, name)).encode()
    return (b"k1" if key_id is None else key_id.encode(), value, topic, partition, offset, T0 + dt.timedelta(seconds=second), 0)


# Ordering cases: ties broken by offset, then by topic; an older record in a
# later batch; a null value that deletes nothing.
BATCH0 = [
    rec("a", 0, 10, "k1", "first"),
    rec("a", 1, 10, "k1", "second"),
    rec("a", 2, 20, "k2", "from-a"),
    rec("b", 0, 20, "k2", "from-b"),
    rec("a", 3, 30, "k3", "newer"),
]
BATCH1 = [rec("a", 4, 5, "k3", "late"), rec("a", 5, 40, None, None)]
WANT = {'"k1"': '"second"', '"k2"': '"from-b"', '"k3"': '"newer"'}


def deliver(spark, folder, rows, name):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder, sub=None):
    return read_archived_stream(spark, os.path.join(folder, "*"), sub, max_files_per_trigger=1)


def test_subscription_selects_topics(spark, scratch):
    inp = os.path.join(scratch, "in")
    deliver(spark, inp, BATCH0 + [rec("event-stream-x", 9, 1, "z", "z"), rec("xevent-stream-y", 9, 1, "z", "z")], "b0")
    got = stream_of(spark, inp, Subscription(pattern="event-stream-.*"))
    out = os.path.join(scratch, "o")
    q = got.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_ck")
    run_until_done(q.trigger(availableNow=True).start())
    assert sorted(r.topic for r in spark.read.parquet(out).collect()) == ["event-stream-x"]


def test_stateful_latest_emits_only_changes(spark, scratch):
    inp, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    deliver(spark, inp, BATCH0, "b0")
    deliver(spark, inp, BATCH1 + [rec("a", 6, 50, "k2", "newest")], "b1")
    run_until_done(stateful.start_latest_state(stream_of(spark, inp), out, ck))
    final = {r.kv_key: r.kv_value for r in stateful.read_latest_state(spark, out).collect()}
    assert final == {**WANT, '"k2"': '"newest"'}
    layers = read_batches(spark, out)
    batch1 = sorted(r.kv_key for r in layers.filter("batch_id = 1").collect())
    assert batch1 == ['"k2"']  # k3's late record changed nothing


def test_stateful_latest_survives_restart(spark, scratch):
    inp, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    deliver(spark, inp, BATCH0, "b0")
    run_until_done(stateful.start_latest_state(stream_of(spark, inp), out, ck))
    deliver(spark, inp, BATCH1, "b1")
    run_until_done(stateful.start_latest_state(stream_of(spark, inp), out, ck))
    final = {r.kv_key: r.kv_value for r in stateful.read_latest_state(spark, out).collect()}
    assert final == WANT


class FailOnce:
    """Writes part of batch 1, then fails before progress is recorded."""

    def __init__(self, out, marker):
        self.out, self.marker = out, marker

    def __call__(self, batch, batch_id):
        rows = batch.select("topic", "partition", "offset")
        if batch_id == 1 and not os.path.exists(self.marker):
            write_batch(rows.limit(1), self.out, batch_id)
            open(self.marker, "w").close()
            raise RuntimeError("made-up failure for the test")
        write_batch(rows, self.out, batch_id)


def test_failed_batch_is_replayed_once(spark, scratch):
    inp, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    deliver(spark, inp, BATCH0, "b0")
    deliver(spark, inp, BATCH1, "b1")
    job = FailOnce(out, os.path.join(scratch, "failed"))
    with pytest.raises(Exception):
        run_until_done(start_micro_batches(stream_of(spark, inp), job, ck, available_now=True))
    run_until_done(start_micro_batches(stream_of(spark, inp), job, ck, available_now=True))
    schema = RECORD_SCHEMA.__class__([RECORD_SCHEMA[c] for c in ("topic", "partition", "offset")])
    got = sorted((r.topic, r.offset) for r in read_batches(spark, out, schema).collect())
    assert got == sorted((r[2], r[4]) for r in BATCH0 + BATCH1)


def moved(record, days):
    """The record with another time."""
    return tuple(v - dt.timedelta(days=days) if isinstance(v, dt.datetime) else v for v in record)


def test_changed_keys_only_go_to_a_store(spark, scratch):
    inp, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    deliver(spark, inp, BATCH0, "b0")
    deliver(spark, inp, BATCH1 + BATCH0 + [rec("a", 6, 50, "k2", "newest")], "b1")  # an older value and copies
    sent = []
    run_until_done(stateful.start_latest_state(
        stream_of(spark, inp), scratch, ck, key_writer=lambda rows, _: sent.append(sorted((r.kv_key, r.kv_value) for r in rows.collect()))
    ))
    assert sent[:2] == [sorted(WANT.items()), [('"k2"', '"newest"')]] and not any(sent[2:])


def test_empty_batches_are_skipped(spark, scratch):
    inp = os.path.join(scratch, "in")
    deliver(spark, inp, BATCH0, "b0")
    seen = []
    filtered = stream_of(spark, inp).filter("topic = 'none'")
    run_until_done(start_micro_batches(filtered, lambda b, i: seen.append(i), os.path.join(scratch, "ck"), available_now=True))
    assert seen == []


def test_minute_rates_add_up_over_batches(spark, scratch):
    inp, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    deliver(spark, inp, BATCH0, "b0")
    # The second delivery repeats two records (copies) and adds one rejected record.
    deliver(spark, inp, BATCH0[:2] + BATCH1, "b1")
    run_until_done(stateful.start_minute_rates(stream_of(spark, inp), out, ck))
    got = {(r.topic, r.window_start.minute): (r.records, r.accepted) for r in stateful.read_minute_rates(spark, out).collect()}
    assert got == {("a", 0): (6, 5), ("b", 0): (1, 1)}


def test_minute_rates_count_late_records(spark, scratch):
    """A record that arrives in a later batch, days behind the others, still counts."""
    inp, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    deliver(spark, inp, BATCH1, "b0")
    run_until_done(stateful.start_minute_rates(stream_of(spark, inp), out, ck))
    first = sum(r.records for r in stateful.read_minute_rates(spark, out).collect())
    late = rec("a", 999, 5, "k9", "late")
    deliver(spark, inp, [tuple(v - dt.timedelta(days=3) if isinstance(v, dt.datetime) else v for v in late)], "b1")
    run_until_done(stateful.start_minute_rates(stream_of(spark, inp), out, ck))
    assert sum(r.records for r in stateful.read_minute_rates(spark, out).collect()) == first + 1
