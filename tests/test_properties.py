"""Property tests: random payloads, including malformed ones, against the
plain-Python rules; results independent of partitioning."""

import json
import os
import sys

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

import brute
from keyforge.functions import with_payload
from keyforge.operators.keyed import latest_by_key
from keyforge.operators.partitioning import rebalance
from keyforge.operators.records import accepted_records
from keyforge.settings import apply_session_settings
from keyforge.sources.records import read_archived_records
from keyforge.streaming.handlers import PartitionHandler, apply_handler

cloudpickle.register_pickle_by_value(sys.modules[__name__])

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**20, 10**20),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8),
)
values = st.recursive(scalars, lambda c: st.lists(c, max_size=3) | st.dictionaries(st.text(max_size=3), c, max_size=3), max_leaves=6)
members = st.dictionaries(st.sampled_from(["id", "name", "ID", "Name", "x"]), values, max_size=4)


def render(doc, mangle):
    text = json.dumps(doc, ensure_ascii=bool(mangle & 1))
    if mangle & 2:
        text = text[: len(text) // 2]  # made-up truncated payload
    if mangle & 4:
        text = " \n" + text + "\t"
    return text


payloads = st.lists(
    st.one_of(
        st.tuples(members, st.integers(0, 7)).map(lambda t: render(t[0], t[1])),
        values.map(json.dumps),
        st.none(),
        st.text(max_size=12),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=payloads)
def test_payload_rules_hold_for_random_payloads(spark, texts):
    apply_session_settings(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.kv_key, r.kv_value, r.reason) for r in with_payload(df, "t").collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        k, v, reason = brute.parse(None if t is None else t.encode())
        gk, gv, greason = got[i]
        if reason == "malformed_json" and brute.lenient_prefix(t):
            continue
        assert greason == reason, (t, got[i])
        assert (gk is None) == (k is None) and (gv is None) == (v is None)
        if k is not None:
            assert brute.same_json(gk, k) and brute.same_json(gv, v), (t, got[i])


def test_keyed_table_independent_of_partitioning(spark, tables):
    rl = read_archived_records(spark, os.path.join(tables, "record_log.parquet"))
    base = sorted(latest_by_key(accepted_records(rl)).collect())
    for n in (1, 3, 17):
        assert sorted(latest_by_key(accepted_records(rl.repartition(n))).collect()) == base
    assert sorted(latest_by_key(accepted_records(rl.union(rl))).collect()) == base


def test_rebalance_spreads_evenly_and_keeps_keys_together(spark, tables):
    rl = read_archived_records(spark, os.path.join(tables, "record_log.parquet"))
    from pyspark.sql import functions as F

    even = rebalance(rl, 3).groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = [r["count"] for r in even]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1 and sum(sizes) == rl.count()
    keyed = rebalance(rl, 3, "key").select("key", F.spark_partition_id().alias("p")).distinct()
    assert keyed.groupBy("key").count().filter("count > 1").count() == 0


class CountingHandler(PartitionHandler):
    """Writes a marker file each time it opens, to count opens per partition."""

    folder = None

    def open(self):
        import uuid

        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()

    def process(self, batch):
        import pyarrow as pa

        return pa.RecordBatch.from_arrays([batch.column("id")], names=["id"])


def test_handler_opens_once_per_non_empty_partition(spark, scratch):
    CountingHandler.folder = scratch

    class Bound(CountingHandler):
        folder = scratch

    df = spark.range(0, 1000, 1, 4).union(spark.range(0, 0, 1, 3))
    out = apply_handler(df, Bound, "id long")
    assert out.count() == 1000
    assert len(os.listdir(scratch)) == 4


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(blobs=st.lists(st.tuples(st.binary(max_size=40), st.booleans(), st.booleans(), st.integers(1, 20)), min_size=1, max_size=30))
def test_lenient_base64_round_trip(spark, blobs):
    """Encoded in either alphabet, with or without padding, wrapped and with
    stray characters, the text decodes back to the bytes (as UTF-8 text)."""
    import base64

    from keyforge.functions import lenient_base64_text

    rows = []
    for i, (raw, urlsafe, pad, wrap) in enumerate(blobs):
        enc = (base64.urlsafe_b64encode if urlsafe else base64.b64encode)(raw).decode()
        if not pad:
            enc = enc.rstrip("=")
        body, tail = enc.rstrip("="), enc[len(enc.rstrip("=")):]
        wrapped = "\n ".join(body[j : j + wrap] for j in range(0, len(body), wrap)) + "!" + tail
        rows.append((i, wrapped, raw.decode("utf-8", "replace")))
    df = spark.createDataFrame(rows, "i int, e string, want string")
    for r in df.select("want", lenient_base64_text("e").alias("got")).collect():
        assert r.got == r.want
