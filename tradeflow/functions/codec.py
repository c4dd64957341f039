"""JSON trade messages: decoding a message value and encoding a trade.

A value decodes against a fixed schema: ``symbol`` (text), ``price`` (double),
``volume`` (32-bit integer) and ``timestamp`` (text). Unknown fields are ignored;
a missing, null, mistyped or out-of-range field alone becomes NULL (a text
price or volume, a fractional or out-of-range volume, a symbol or timestamp that
is not text). A value that is NULL or not one complete JSON object decodes to
four NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradeflow import schemas

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType(schemas.TRADE_MESSAGE.fields + [StructField(_CORRUPT, StringType(), True)])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Text that a number, a truth value, an object or an array would decode to as well.
_MAYBE_NOT_TEXT = r"\A(-?[0-9]|true\z|false\z|[\[{])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str) -> Column:
    """The message value as UTF-8 text."""
    return _col(value).cast("string")


def parse_value(text: Column | str) -> Column:
    """Struct of the four trade fields plus the parser's corrupt-record marker."""
    return F.from_json(_col(text), _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_json_object(text: Column | str, parsed: Column) -> Column:
    """True when the text is one complete JSON object.

    Spark's parser stops after the first value, so the text is also counted as the
    elements of an array: objects in a row or trailing text do not make exactly one.
    A field of the wrong type sets the corrupt-record marker as well; only then is the
    text parsed again without fields, which tells whether the JSON itself is broken.
    """
    t = F.btrim(_col(text), F.lit(" \t\r\n"))  # JSON whitespace around the object
    shaped = t.startswith("{") & t.endswith("}")
    single = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    sound = F.from_json(t, f"{_CORRUPT} string", _PARSE_OPTIONS)[_CORRUPT].isNull()
    return F.coalesce(shaped & single & (parsed[_CORRUPT].isNull() | sound), F.lit(False))


def text_field(text: Column | str, parsed: Column, name: str) -> Column:
    """A field's value if it is JSON text. The type is looked up only for values that could be something else."""
    value = parsed[name]
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_col(text)), f"$.{name}", "variant"))
    return F.when(value.rlike(_MAYBE_NOT_TEXT) & ~F.coalesce(kind == "STRING", F.lit(False)), None).otherwise(value)


def decoded_fields(text: Column | str, parsed: Column) -> list[Column]:
    """The four trade fields of a parsed value, each NULL where its type is wrong."""
    return [(text_field(text, parsed, f.name) if isinstance(f.dataType, StringType) else parsed[f.name]).alias(f.name)
            for f in schemas.TRADE_MESSAGE.fields]


def decode_value(value: Column | str) -> Column:
    """Decoded trade struct (``symbol``, ``price``, ``volume``, ``timestamp``) of a binary message value."""
    text = value_text(value)
    parsed = parse_value(text)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRADE_MESSAGE.fields]
    return F.when(is_json_object(text, parsed), F.struct(*decoded_fields(text, parsed))).otherwise(F.struct(*nulls))


def encode_trade(symbol: Column | str, price: Column | str, volume: Column | str,
                 timestamp_text: Column | str) -> Column:
    """UTF-8 JSON bytes of one trade; NULL fields are left out of the object."""
    obj = F.struct(_col(symbol).alias("symbol"), _col(price).alias("price"),
                   _col(volume).alias("volume"), _col(timestamp_text).alias("timestamp"))
    return F.to_json(obj).cast("binary")
