"""Text column helpers: lossless UTF-8 decoding, JSON quoting, line ends, byte-order marks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte sequence with U+FFFD.

    ``decode(bin, 'UTF-8')`` throws on bad bytes; a cast followed by
    ``make_valid_utf8`` never does. Null stays null, empty stays empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("make_valid_utf8", c.cast("string"))


def json_quote(col: Column | str) -> Column:
    """Render text as a JSON string literal.

    Only quote, backslash and control characters are escaped; non-ASCII text is
    kept as is. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c.cast("variant"))


def strip_bom(col: Column | str) -> Column:
    """Drop one leading UTF-8 byte-order mark (U+FEFF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^﻿", "")


def normalize_line_ends(col: Column | str) -> Column:
    """Turn CRLF and lone CR into LF and end the last line with one LF.

    ``a\\r\\nb`` gives ``a\\nb\\n``; ``a\\rb\\n\\n`` gives ``a\\nb\\n\\n``; ``a\\n`` stays.
    """
    c = F.col(col) if isinstance(col, str) else col
    lf = F.regexp_replace(c, "\r\n?", "\n")
    return F.when(lf.endswith("\n") | (lf == ""), lf).otherwise(F.concat(lf, F.lit("\n")))
