"""Column expressions shared by the operators, and small scalar routines."""

from hazardlake.functions.dates import is_blank, parse_dmy, strict_dmy_valid
from hazardlake.functions.numbers import parse_decimal_text, parse_int_text
from hazardlake.functions.text import clip_head, decode_entities, reported_by, strip_ws

__all__ = [
    "clip_head",
    "decode_entities",
    "is_blank",
    "parse_decimal_text",
    "parse_dmy",
    "parse_int_text",
    "reported_by",
    "strict_dmy_valid",
    "strip_ws",
]
