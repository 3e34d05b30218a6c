"""The members that payloads have, at any depth, and their types over time."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyforge.functions import utf8_text
from keyforge.operators.records import IDENTITY, distinct_records

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def member_types(text: str) -> set[tuple[str, str]]:
    """``(path, type)`` of every member of a JSON object; none for other texts.

    Names follow a slash each, with ``~0`` for a tilde and ``~1`` for a slash in
    a name; elements of a list are ``*``. A repeated member counts by its last
    occurrence.
    """
    try:
        root = json.loads(text, parse_constant=_no_constant, parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("", root)] if isinstance(root, dict) else []
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inside = [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in value.items()]
        else:
            inside = [(f"{path}/*", element) for element in value]
        found.update((name, _TYPES[type(member)]) for name, member in inside)
        left += [(name, member) for name, member in inside if isinstance(member, (dict, list))]
    return found


def payload_schema(records: DataFrame) -> DataFrame:
    """``(topic, path, type, records, first_seen, last_seen)`` over all payloads.

    Each Arrow batch is summed up before the shuffle, so a topic's size doesn't
    matter there. Redelivered copies count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str, str], list] = {}
            for topic, micros, text in zip(*(batch.column(c).to_pylist() for c in ("topic", "micros", "text"))):
                for path, kind in member_types(text or ""):
                    entry = seen.setdefault((topic, path, kind), [0, micros, micros])
                    entry[:] = entry[0] + 1, min(entry[1], micros), max(entry[2], micros)
            rows = [(topic, path.encode("utf-8", "replace").decode(), kind, *entry) for (topic, path, kind), entry in seen.items()]
            names = ["topic", "path", "type", "records", "first", "last"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], _PARTIAL)

    texts = distinct_records(records.select(*IDENTITY, "timestamp", "value"))
    texts = texts.select("topic", F.unix_micros("timestamp").alias("micros"), utf8_text("value").alias("text"))
    partial = texts.mapInArrow(run, "topic string, path string, type string, records long, first long, last long")
    return partial.groupBy("topic", "path", "type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )


_PARTIAL = pa.schema(
    [("topic", pa.string()), ("path", pa.string()), ("type", pa.string()), ("records", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]
)
