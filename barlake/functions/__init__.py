"""Column expressions: message codecs, time parsing and formatting, ordering keys.

Everything here returns a Spark ``Column`` built from built-in functions, so
it runs in the JVM under whole-stage code generation and works unchanged in
batch and streaming plans.
"""

from barlake.functions.messages import decode_message, encode_tick, route_symbol
from barlake.functions.order import latest_first_key
from barlake.functions.times import (
    format_utc_offset,
    format_utc_stamp,
    local_date,
    parse_instant,
    utc_date,
)

__all__ = [
    "decode_message",
    "encode_tick",
    "route_symbol",
    "latest_first_key",
    "format_utc_offset",
    "format_utc_stamp",
    "local_date",
    "parse_instant",
    "utc_date",
]
