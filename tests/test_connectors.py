"""Broker options and the external key-value writer.

These check option maps and the calls a recording client receives; they do not
show that the connectors work against real servers, which this suite has none of.
"""

import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle

from keyforge.sinks.kv_store import KeyValueStoreWriter
from keyforge.sinks.outbound import kafka_sink_options
from keyforge.sources.records import ScramLogin, Subscription, kafka_source_options

# The recording client below runs on executors, which cannot import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_kafka_source_options_topics_and_start():
    opts = kafka_source_options("b1:9092,b2:9092", Subscription(topics=("a", "b"), starting_offsets="earliest"))
    assert opts["subscribe"] == "a,b"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.metadata.max.age.ms"] == "5000"
    assert "group.id" not in " ".join(opts) and "deserializer" not in " ".join(opts)


def test_kafka_source_options_pattern_offsets_and_login():
    sub = Subscription(pattern="event-stream-.*", starting_offsets={"t": {0: 5, 1: -2}})
    # Made-up credentials for the test, with characters that need escaping.
    login = ScramLogin(username='u"ser', password="p\\w")
    opts = kafka_source_options("b:9092", sub, login)
    assert opts["subscribePattern"] == "event-stream-.*"
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 5, "1": -2}}
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert 'username="u\\"ser" password="p\\\\w";' in opts["kafka.sasl.jaas.config"]
    assert "p\\w" not in repr(login)


def test_kafka_sink_options():
    opts = kafka_sink_options("b:9092", client_id="c")
    assert opts["kafka.acks"] == "all" and opts["kafka.client.id"] == "c"
    with pytest.raises(ValueError):
        kafka_sink_options("")


class RecordingClient:
    """Writes each executed pipeline to a file so the test can read the calls."""

    def __init__(self, folder, fail=False):
        self.folder, self.fail = folder, fail

    def pipeline(self):
        return RecordingPipeline(self)

    def close(self):
        with open(os.path.join(self.folder, f"close-{uuid.uuid4().hex}"), "w"):
            pass


class RecordingPipeline:
    def __init__(self, client):
        self.client, self.cmds = client, []

    def set(self, k, v):
        self.cmds.append([k, v])

    def execute(self):
        if self.client.fail:
            raise IOError("made-up store failure")
        path = os.path.join(self.client.folder, f"exec-{uuid.uuid4().hex}.json")
        with open(path, "w") as fh:
            json.dump(self.cmds, fh)


class Factory:
    def __init__(self, folder, fail=False):
        self.folder, self.fail = folder, fail

    def __call__(self):
        return RecordingClient(self.folder, self.fail)


def _calls(folder):
    execs = [json.load(open(os.path.join(folder, n))) for n in os.listdir(folder) if n.startswith("exec-")]
    closes = [n for n in os.listdir(folder) if n.startswith("close-")]
    return execs, closes


def test_store_writer_batches_and_closes(spark, scratch):
    rows = [(f'"{i}"', f'"v{i}"') for i in range(25)]
    df = spark.createDataFrame(rows, "kv_key string, kv_value string")
    KeyValueStoreWriter(Factory(scratch), chunk_size=4, partitions=3).write(df)
    execs, closes = _calls(scratch)
    assert sorted(tuple(c) for e in execs for c in e) == sorted(rows)
    assert all(len(e) <= 4 for e in execs)
    assert 1 <= len(closes) <= 3  # one client per non-empty partition


def test_store_writer_fails_or_skips(spark, scratch):
    df = spark.createDataFrame([('"a"', '"b"')], "kv_key string, kv_value string")
    with pytest.raises(Exception):
        KeyValueStoreWriter(Factory(scratch, fail=True)).write(df)
    KeyValueStoreWriter(Factory(scratch, fail=True), on_error="skip").write(df)


class DictStore:
    """Made-up store for the test: MGET answers from a fixed mapping."""

    data = {'"a"': '"1"', '"b"': '"2"'}

    def mget(self, keys):
        return [self.data.get(k) for k in keys]

    def close(self):
        pass


def test_lookup_in_store_batches_keys(spark):
    from keyforge.sinks.kv_store import lookup_in_store

    df = spark.createDataFrame([(1, '"a"'), (2, '"zz"'), (3, None), (4, '"b"')], "request_id bigint, kv_key string")
    got = sorted(tuple(r) for r in lookup_in_store(df, DictStore).collect())
    assert got == [(1, '"a"', '"1"'), (2, '"zz"', None), (3, None, None), (4, '"b"', '"2"')]


class RecordingCommands(RecordingPipeline):
    def xadd(self, name, fields):
        self.cmds.append(["xadd", name, fields["json_in"], fields["value_ts"]])

    def publish(self, channel, message):
        self.cmds.append(["publish", channel, message])


class CommandClient(RecordingClient):
    def pipeline(self):
        return RecordingCommands(self)


class CommandFactory(Factory):
    def __call__(self):
        return CommandClient(self.folder)


def test_xadd_and_publish(spark, scratch):
    from keyforge.sinks.kv_store import append_to_store_streams, publish_to_channels

    log_rows = spark.createDataFrame([("audit", "{}", "1"), ("audit", "[", "2")], "stream string, json_in string, value_ts string")
    append_to_store_streams(log_rows, CommandFactory(scratch), chunk_size=1)
    chans = spark.createDataFrame([("c1", "m1"), ("c2", "m2")], "channel string, message string")
    publish_to_channels(chans, CommandFactory(scratch))
    execs, _ = _calls(scratch)
    cmds = sorted(tuple(c) for e in execs for c in e)
    assert cmds == [("publish", "c1", "m1"), ("publish", "c2", "m2"), ("xadd", "audit", "[", "2"), ("xadd", "audit", "{}", "1")]
