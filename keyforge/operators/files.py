"""Keyed tables and texts built from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyforge.functions import json_quote, normalize_line_ends, utf8_text


def latest_from_lines(parsed_lines: DataFrame) -> DataFrame:
    """Keyed table from parsed JSON lines: the latest accepted line per key by
    (modified_at, file_path, line_no)."""
    acc = parsed_lines.filter(F.col("reason").isNull())
    order = F.struct("modified_at", "file_path", "line_no")
    return acc.groupBy("kv_key").agg(F.max_by("kv_value", order).alias("kv_value"))


def line_quarantine(parsed_lines: DataFrame) -> DataFrame:
    """Rejected lines with file, line number and reason."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def csv_to_keyed(rows: DataFrame, key_col: str = "id", value_col: str = "name", time_col: str = "updated_at") -> DataFrame:
    """Keyed table from CSV rows: id and name cells as JSON strings; the row with
    the greatest (updated_at as a UTC timestamp, nulls lowest; file_path; row)
    wins. Rows with an empty id or name are skipped."""
    ok = rows.filter(
        F.col(key_col).isNotNull() & (F.col(key_col) != "") & F.col(value_col).isNotNull() & (F.col(value_col) != "")
    )
    order = F.struct(F.try_to_timestamp(F.col(time_col)).alias("t"), F.col("file_path"), F.col("_row"))
    best = ok.groupBy(key_col).agg(F.max_by(F.col(value_col), order).alias("_v"))
    return best.select(json_quote(key_col).alias("kv_key"), json_quote("_v").alias("kv_value"))


def whole_texts(files: DataFrame) -> DataFrame:
    """One row per non-empty file: its text with line ends normalised to LF."""
    nonempty = files.filter(F.length("content") > 0)
    return nonempty.select("file_path", normalize_line_ends(utf8_text("content")).alias("text"))
