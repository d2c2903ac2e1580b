"""The call record: its table schema, its JSON wire form, and lenient decoding.

A call message is a flat JSON object with camelCase keys. Decoding keeps strings verbatim (a JSON number
where a string is expected becomes its text), defaults absent or null numbers to 0, truncates fractional
or quoted numbers toward zero, and flags a message as bad when it is not a JSON object or a number field
does not convert within its type's range. A bad message never becomes a row of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALL_SCHEMA = T.StructType([
    T.StructField("impi_from", T.StringType()),
    T.StructField("impi_to", T.StringType()),
    T.StructField("call_time", T.LongType()),
    T.StructField("call_duration", T.IntegerType()),
    T.StructField("impi_from_location", T.StringType()),
])
CALL_COLUMNS = tuple(CALL_SCHEMA.fieldNames())
CALL_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in CALL_SCHEMA.fields)

# JSON key of each table column, in the order the producer writes them.
WIRE_NAMES = {
    "impi_from": "impiFrom",
    "impi_to": "impiTo",
    "call_time": "callTime",
    "call_duration": "callDuration",
    "impi_from_location": "impiFromLocation",
}

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
POSITION = ("topic", "partition", "offset")

_CORRUPT = "_corrupt_message"
_WIRE_SCHEMA = T.StructType(
    [T.StructField(w, T.StringType()) for w in WIRE_NAMES.values()] + [T.StructField(_CORRUPT, T.StringType())])
_NUMBER = "decimal(38,18)"


def parse_call_json(value: Column | str) -> Column:
    """The message parsed with every field as a string, plus the raw text when it is not a JSON object.

    Null and empty payloads parse to a null struct.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.from_json(col, _WIRE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                                            "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def ends_as_object(value: Column | str) -> Column:
    """True when the text is one JSON object with nothing but white space after it.

    The parser stops at the end of the first value. That is the end of the text if its only closing brace is there.
    Otherwise the text, as the only element of an array and as the only member of an object, must also leave
    both of them well formed.
    """
    col = F.col(value) if isinstance(value, str) else value
    flat = col.rlike("\\A\\{[^}]*+\\}[ \\t\\r\\n]*\\z")
    return F.when(flat, F.lit(True)).otherwise(
            col.rlike("\\}[ \\t\\r\\n]*\\z")
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1, F.lit(False))
            & F.get_json_object(F.concat(F.lit('{"m":'), col, F.lit("}")), "$.m").isNotNull())


def _number(text: Column, target: str) -> Column:
    # Absent or null gives 0; otherwise parse as an exact decimal and truncate toward zero into the
    # target type. Non-numeric text or a value outside the target range gives null.
    return F.coalesce(text, F.lit("0")).try_cast(_NUMBER).try_cast(target)


def decoded_call_columns(parsed: Column) -> list[Column]:
    """The five typed call columns taken from a parsed message."""
    return [
        parsed[WIRE_NAMES["impi_from"]].alias("impi_from"),
        parsed[WIRE_NAMES["impi_to"]].alias("impi_to"),
        _number(parsed[WIRE_NAMES["call_time"]], "bigint").alias("call_time"),
        _number(parsed[WIRE_NAMES["call_duration"]], "int").alias("call_duration"),
        parsed[WIRE_NAMES["impi_from_location"]].alias("impi_from_location"),
    ]


def is_bad_call(parsed: Column, call_time: Column, call_duration: Column) -> Column:
    """True for a message that must not become a call row."""
    return (parsed.isNull() | parsed[_CORRUPT].isNotNull() | call_time.isNull() | call_duration.isNull())


def encode_call_json(prefix: str = "") -> Column:
    """One compact JSON object per call with camelCase keys in wire order; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(prefix + c).alias(w) for c, w in WIRE_NAMES.items()]))
