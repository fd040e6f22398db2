"""JSON tick messages: decode, encode and route.

A message is one JSON object with the keys ``symbol``, ``timestamp``,
``open``, ``high``, ``low``, ``close`` and ``volume``; producers may add
others. Prices may be a bare ``NaN``.

Decoding reads every key as text first. Spark's JSON reader turns any
scalar into its text, so a well-formed object never fails on a value's
type, and only text that is not one JSON object is flagged malformed.
Numbers are then cast, so ``1.50`` and ``1.5`` decode to the same double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barlake.schemas import PRICE_KEYS, TICK_KEYS

UNKNOWN_ROUTE = "UNKNOWN"
# A message is parsed as the first of two elements of an array, the second of which
# holds this key: any text beside the message's own object breaks or lengthens the array.
_END = "_end_of_barlake_message"
# Text of a value that may have been a number, a boolean, an object or an array.
_MAYBE_NOT_TEXT = r'^(?:[-+]?[0-9.]|true$|false$|["\[{])'
_TEXT_SYMBOL = r'"symbol"\s*:\s*"'
# Bare non-finite numbers, which strict JSON lacks.
NON_FINITE = r":\s*[-+]?(?:NaN|Infinity)\b"
# A bare non-finite number comes back from the text reader in quotes.
_QUOTED_NON_FINITE = r'^"(NaN|[+-]?Infinity)"$'
# Bytes of the longest symbol that gets a folder of its own.
LONGEST_SYMBOL = 80
# Spark's JSON writer quotes non-finite doubles; ticks carry them bare.
_QUOTED_PRICE = r'"(open|high|low|close)":"(NaN|-?Infinity)"'


def _text_schema(keys: tuple[str, ...]) -> ArrayType:
    return ArrayType(StructType([StructField(k, StringType()) for k in (*keys, _END)]))


def _to_double(text: Column) -> Column:
    # Adding zero turns -0.0 into 0.0, which equal each other in batch but not in streaming state.
    return F.regexp_replace(text, _QUOTED_NON_FINITE, "$1").try_cast("double") + F.lit(0.0)


def _to_long(text: Column) -> Column:
    """Integer text as a long; an integral number spelled with a fraction or
    exponent (``100.0``, ``1e2``) gives the same long, anything else null."""
    as_double = text.try_cast("double")
    integral = (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(2.0**63))
    return F.coalesce(text.try_cast("long"), F.when(integral, as_double.cast("long")))


def message_keys(extra_text_keys: tuple[str, ...] = ()) -> tuple[str, ...]:
    return tuple(TICK_KEYS) + tuple(k for k in extra_text_keys if k not in TICK_KEYS)


def parse_message_text(text: Column, extra_text_keys: tuple[str, ...] = ()) -> Column:
    """Message text parsed with every key as text, as the first element of an array that
    ends with a mark; strict JSON except that a bare NaN is a number."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')),
        _text_schema(message_keys(extra_text_keys)),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )


def decoded_from_parsed(raw: Column, extra_text_keys: tuple[str, ...] = ()) -> Column:
    """Typed tick fields plus ``malformed`` from :func:`parse_message_text`'s result."""
    message, end = F.get(raw, 0), F.get(raw, 1)[_END]
    malformed = ~F.coalesce((F.size(raw) == 2) & message.isNotNull() & (end == F.lit("1")), F.lit(False))
    fields = []
    for k in message_keys(extra_text_keys):
        v = message[k]
        if k in PRICE_KEYS:
            v = _to_double(v)
        elif k == "volume":
            v = _to_long(v)
        fields.append(F.when(~malformed, v).alias(k))
    return F.struct(*fields, malformed.alias("malformed"))


def decode_message(text: Column, extra_text_keys: tuple[str, ...] = ()) -> Column:
    """Decode message text into a struct of typed tick fields plus ``malformed``.

    ``malformed`` is true when the text is null, empty, not valid JSON, not
    an object, or has anything but blanks beside the object. Then every value
    field is null. Otherwise missing keys and JSON nulls are null, other keys
    are ignored, and text values are kept exactly.
    """
    return decoded_from_parsed(parse_message_text(text, extra_text_keys), extra_text_keys)


def names_folder(symbol: Column) -> Column:
    """Whether a symbol can name a folder; a null can. File systems take names of 255 bytes,
    and of a symbol's bytes each may be written as three, behind the column's name."""
    return F.coalesce(F.octet_length(symbol) <= LONGEST_SYMBOL, F.lit(True))


def route_symbol(decoded: Column, text: Column) -> Column:
    """Routing folder of a message: its symbol when the message is a JSON
    object whose symbol is non-empty text that can name a folder, else ``UNKNOWN``.

    Decoding turns any value into text, so for a symbol that could have been a
    number, a boolean, an object or an array the message's own value is asked
    for its type. A message with a key twice has no such value; its text decides.
    """
    sym = decoded["symbol"]
    value = F.try_variant_get(F.try_parse_json(F.regexp_replace(text, NON_FINITE, ":null")), "$.symbol", "variant")
    is_text = ~sym.rlike(_MAYBE_NOT_TEXT) | F.coalesce(F.schema_of_variant(value) == "STRING", text.rlike(_TEXT_SYMBOL))
    return F.when(~decoded["malformed"] & sym.isNotNull() & (sym != F.lit("")) & names_folder(sym) & is_text, sym).otherwise(
        F.lit(UNKNOWN_ROUTE)
    )


def encode_tick(
    symbol: Column,
    timestamp_text: Column,
    open_: Column,
    high: Column,
    low: Column,
    close: Column,
    volume: Column,
) -> Column:
    """UTF-8 JSON message bytes with exactly the seven tick keys.

    Nulls are written as JSON null (never a missing key) and non-finite
    prices as bare ``NaN``/``Infinity``, as producers send them.
    """
    body = F.to_json(
        F.struct(
            symbol.cast("string").alias("symbol"),
            timestamp_text.cast("string").alias("timestamp"),
            open_.cast("double").alias("open"),
            high.cast("double").alias("high"),
            low.cast("double").alias("low"),
            close.cast("double").alias("close"),
            volume.cast("long").alias("volume"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.regexp_replace(body, _QUOTED_PRICE, '"$1":$2').cast("binary")

