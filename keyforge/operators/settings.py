"""Encoded mail settings: decode and keep the current version of each setting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyforge.functions import lenient_base64_text


def decode_settings(settings: DataFrame) -> DataFrame:
    """Every version decoded: setting_id and value."""
    return settings.select("setting_id", lenient_base64_text("encoded").alias("value"))


def current_settings(settings: DataFrame) -> DataFrame:
    """Per (scope, name): the version with the greatest updated_at (ties: greater
    setting_id), decoded. Only the winning version is decoded."""
    order = F.struct("updated_at", "setting_id")
    cur = settings.groupBy("scope", "name").agg(F.max_by(F.struct("setting_id", "encoded"), order).alias("_w"))
    return cur.select(
        "scope",
        "name",
        F.col("_w.setting_id").alias("setting_id"),
        lenient_base64_text(F.col("_w.encoded")).alias("value"),
    )
