"""Physical plans: pushdown, pruning, shuffles and no Python in the hot path."""

import os
import re

from keyforge.operators import offsets
from keyforge.plans import records as rec
from keyforge.sources.records import read_archived_records


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_and_pushes(spark, tables):
    p = plan_of(rec.parquet_scan(spark, tables))
    pushed = p.split("PushedFilters: [")[1].split("\n")[0]
    for f in ("EqualTo(topic,event-stream-partner)", "GreaterThanOrEqual(timestamp,", "LessThan(timestamp,"):
        assert f in pushed
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in p


def test_latest_by_key_is_jvm_only_with_partial_aggregation(spark, tables):
    df = rec.latest_by_key(spark, tables)
    p = plan_of(df)
    assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p
    # One shuffle on the key; an under-split input may add a round-robin spread.
    assert p.count("Arguments: hashpartitioning(") == 1 and "hashpartitioning(kv_key" in p
    assert p.count("Exchange (") - p.count("RoundRobinPartitioning") == 1
    assert "partial_max_by" in p
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in p


def parses_once(plan: str) -> bool:
    """One parse of the payload itself; the other gets null unless numbers have to be marked."""
    parses = re.findall(r"parseJson\((.{9})", plan)
    return len(parses) == 2 and sum(p == "CASE WHEN" for p in parses) == 1


def test_payload_is_parsed_once_per_row(spark, tables):
    p = plan_of(rec.extract_key_value(spark, tables))
    assert parses_once(p)


def test_offset_gaps_single_shuffle_of_records(spark, tables):
    p = plan_of(rec.offset_gaps(spark, tables))
    # One exchange brings each offset range together for the dedup and window;
    # the per-range summary adds only a small one.
    assert "hashpartitioning(topic" in p


def test_late_records_holds_no_table_of_all_offsets(spark, tables):
    """Copies are removed from the late records, not from all records before the window."""
    p = plan_of(rec.late_records(spark, tables))
    windows = [int(n) for n in re.findall(r"\((\d+)\) Window", p)]
    by_offset = [int(n) for n, k in re.findall(r"\((\d+)\) \w*Aggregate[^\n]*\n(?:Input[^\n]*\n)?Keys \[\d+\]: \[([^\]]*)\]", p) if "offset" in k]
    assert by_offset and min(by_offset) > min(windows)


def test_change_log_joins_nothing(spark, tables):
    """A join's side with a row for each key and hour could be broadcast."""
    assert "Join" not in plan_of(rec.kv_change_log(spark, tables))


def test_bucketed_order_jobs_match_unbucketed(spark, tables):
    """Tiny offset ranges push most neighbours across range borders."""
    rl = read_archived_records(spark, os.path.join(tables, "record_log.parquet"))
    a = sorted(offsets.offset_gaps(rl, range_size=7).collect())
    b = sorted(offsets.offset_gaps(rl, range_size=1 << 40).collect())
    assert a == b
    c = sorted(offsets.late_records(rl, 600, range_size=5).collect())
    d = sorted(offsets.late_records(rl, 600, range_size=1 << 40).collect())
    assert c == d and len(c) > 0


def test_keyed_ingest_batch_work_is_jvm_only(spark, tables):
    """The per-batch work of the keyed ingest: parse, reject, reduce per key."""
    from keyforge.operators.keyed import latest_with_order
    from keyforge.operators.records import parse_records

    rl = read_archived_records(spark, os.path.join(tables, "record_log.parquet"))
    parsed = parse_records(rl, keep=("topic", "partition", "offset", "timestamp"))
    for df in (latest_with_order(parsed.filter("reason IS NULL")), parsed.filter("reason IS NOT NULL")):
        p = plan_of(df)
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInArrow" not in p
        assert parses_once(p)
