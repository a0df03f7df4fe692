"""The contract message: what discovery publishes and scoring reads.

A message is a UTF-8 JSON object with six fields: ``address``, ``bytecode``,
``timestamp`` (producer wall clock), ``supply`` (amount text, up to 78 digits)
and the histories ``tx`` and ``itx``, arrays of objects with seven text fields.
Decoding keeps text exactly, turns JSON numbers into their text, drops unknown
fields, and gives NULL in all six fields for a value that is not a UTF-8 JSON
object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainrisk.functions.columns import as_col

HISTORY_FIELDS: tuple[str, ...] = (
    "blockNumber", "timeStamp", "hash", "from", "to", "value", "input",
)
HISTORY_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in HISTORY_FIELDS])
HISTORY_ARRAY = T.ArrayType(HISTORY_STRUCT)

MESSAGE_FIELDS: tuple[str, ...] = ("address", "bytecode", "timestamp", "tx", "itx", "supply")
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("bytecode", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("tx", HISTORY_ARRAY),
        T.StructField("itx", HISTORY_ARRAY),
        T.StructField("supply", T.StringType()),
    ]
)


_FIELD = "\"(?:" + "|".join(dict.fromkeys([*MESSAGE_FIELDS, *HISTORY_FIELDS])) + ")\"\\s*+:\\s*+"
_REAL_NUMBER = _FIELD + r"-?[0-9]++[.eE]"
_NUMBER = f"({_FIELD})" + r"(-?[0-9][0-9.eE+-]*+)"


def _numbers_as_text(text: Column) -> Column:
    """JSON text with quotes around the numbers of message fields.

    The parser writes a number such as ``1.50e3`` in its own way, but keeps text.
    Escaped quotes are held back meanwhile, so that a name inside text isn't taken
    for a field; the characters that stand for them cannot occur in JSON.
    """
    held = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x03")), F.lit("\\\""), F.lit("\x02"))
    quoted = F.regexp_replace(held, _NUMBER, '$1"$2"')
    restored = F.replace(F.replace(quoted, F.lit("\x02"), F.lit("\\\"")), F.lit("\x03"), F.lit("\\\\"))
    return F.when(text.rlike(_REAL_NUMBER), restored).otherwise(text)


def is_json_object(value: Column | str) -> Column:
    """True when binary or text ``value`` is valid UTF-8 holding one JSON object and nothing else."""
    text = as_col(value).cast("string")
    # Within brackets, text after the object or a second object is an error or a second element.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.from_json(text, "_corrupt_record string", {"allowSingleQuotes": "false"})
    is_object = F.json_object_keys(text).isNotNull() & alone & strict["_corrupt_record"].isNull()
    return F.coalesce(F.is_valid_utf8(text) & is_object, F.lit(False))


def decode_value(value: Column | str) -> Column:
    """Struct of the six message fields; NULL fields when not a JSON object."""
    v = as_col(value)
    parsed = F.from_json(_numbers_as_text(v.cast("string")), MESSAGE_SCHEMA)
    return F.when(is_json_object(v), parsed).otherwise(F.lit(None).cast(MESSAGE_SCHEMA))


def encode_value(
    address: Column | str = "address",
    bytecode: Column | str = "bytecode",
    timestamp: Column | str = "timestamp",
    tx: Column | str = "tx",
    itx: Column | str = "itx",
    supply: Column | str = "supply",
) -> Column:
    """UTF-8 JSON text of a message; NULL fields are written as JSON null."""
    payload = F.struct(
        as_col(address).alias("address"),
        as_col(bytecode).alias("bytecode"),
        as_col(timestamp).alias("timestamp"),
        as_col(tx).cast(HISTORY_ARRAY).alias("tx"),
        as_col(itx).cast(HISTORY_ARRAY).alias("itx"),
        as_col(supply).alias("supply"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def empty_history() -> Column:
    return F.array().cast(HISTORY_ARRAY)


def history_or_empty(c: Column | str) -> Column:
    """A history array, an absent or NULL one counting as empty."""
    return F.coalesce(as_col(c), empty_history())


def combined_timestamps(tx: Column | str = "tx", itx: Column | str = "itx") -> Column:
    """Every ``tx`` timeStamp in array order, then every ``itx`` one; unsorted, duplicates kept."""
    return F.concat(
        F.transform(history_or_empty(tx), lambda e: e["timeStamp"]),
        F.transform(history_or_empty(itx), lambda e: e["timeStamp"]),
    )


def history_size(c: Column | str) -> Column:
    """Element count of a history array, 0 when NULL or absent."""
    return F.size(history_or_empty(c)).cast("int")
