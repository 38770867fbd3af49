"""Column expressions: parsing of raw text, flags, region keys and rounding.

All of them are native Spark expressions, so they run inside whole-stage codegen.
"""

from panelcast.functions.parsing import (
    clip_non_negative,
    is_truthy,
    parse_day,
    parse_number,
    region_key,
    round_count,
    strip_space,
)

__all__ = [
    "clip_non_negative",
    "is_truthy",
    "parse_day",
    "parse_number",
    "region_key",
    "round_count",
    "strip_space",
]
