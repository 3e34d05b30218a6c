"""Lenient Base64 decoding as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyforge.functions.text import utf8_text


def lenient_base64_text(col: Column | str) -> Column:
    """Decode Base64 text leniently to UTF-8 text.

    Cut at the first ``=``; read ``-`` as ``+`` and ``_`` as ``/`` (both
    alphabets); drop every other character outside the alphabet (wrapping,
    spaces, stray symbols); drop a single leftover character that cannot form
    a byte; decode; then replace invalid UTF-8 with U+FFFD. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring_index(c, "=", 1)
    clean = F.regexp_replace(F.translate(head, "-_", "+/"), "[^A-Za-z0-9+/]", "")
    n = F.length(clean)
    usable = F.when(n % 4 == 1, F.call_function("left", clean, n - 1)).otherwise(clean)
    padded = F.rpad(usable, (((F.length(usable) + 3) / 4).cast("int") * 4), "=")
    return utf8_text(F.unbase64(padded))
