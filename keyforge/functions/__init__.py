"""Column expressions shared by every job: text decoding, payload parsing, Base64."""

from keyforge.functions.text import (
    json_quote,
    normalize_line_ends,
    strip_bom,
    utf8_text,
)
from keyforge.functions.payload import (
    REASONS,
    json_type,
    json_values_equal,
    member_path,
    record_order,
    render_text,
    with_payload,
)
from keyforge.functions.base64 import lenient_base64_text

__all__ = [
    "REASONS",
    "json_quote",
    "json_type",
    "json_values_equal",
    "lenient_base64_text",
    "member_path",
    "normalize_line_ends",
    "record_order",
    "render_text",
    "strip_bom",
    "utf8_text",
    "with_payload",
]
