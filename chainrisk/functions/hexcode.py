"""Contract bytecode as hex text.

Code is read the way the risk model was defined: an optional single lower-case
``0x`` prefix, then hex digits of either case read in pairs from the left, an
odd final digit forming a byte by itself (``550`` is ``0x55, 0x00``).  Every byte
counts, instruction operands and trailing metadata included, so a feature is a
byte histogram rather than a disassembly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainrisk.functions.columns import as_col
from chainrisk.functions.opcodes import FEATURE_OPCODES, opcode_names

_HEX_DIGITS = r"^[0-9a-fA-F]*\z"


def strip_hex_prefix(c: Column | str) -> Column:
    """Remove one leading lower-case ``0x``; ``0X`` is not a prefix."""
    c = as_col(c)
    return F.when(c.startswith("0x"), F.substr(c, F.lit(3))).otherwise(c)


def is_valid_bytecode(c: Column | str) -> Column:
    """Non-NULL and only hex digits (possibly none) after the optional prefix."""
    c = as_col(c)
    return F.coalesce(strip_hex_prefix(c).rlike(_HEX_DIGITS), F.lit(False))


def even_hex(c: Column | str) -> Column:
    """Digits after the prefix, lower-cased, with a ``0`` put before an odd last digit."""
    digits = F.lower(strip_hex_prefix(c))
    n = F.length(digits)
    return F.when(
        n % 2 == 1,
        F.concat(F.left(digits, n - 1), F.lit("0"), F.right(digits, F.lit(1))),
    ).otherwise(digits)


def code_as_latin1(c: Column | str) -> Column:
    """The code's bytes as a string of one ISO-8859-1 character per byte.

    This keeps byte counting inside native string functions: counting a byte
    value is counting one character.
    """
    return F.decode(F.unhex(even_hex(c)), "ISO-8859-1")


def byte_count(latin1: Column, value: int) -> Column:
    """Occurrences of one byte value in a :func:`code_as_latin1` string."""
    return (F.length(latin1) - F.length(F.replace(latin1, F.lit(chr(value)), F.lit("")))).cast(
        "long"
    )


def code_length_bytes(c: Column | str) -> Column:
    """Byte length: digits after one leading ``0x`` halved and rounded up."""
    return F.floor((F.length(strip_hex_prefix(c)) + 1) / 2).cast("long")


def feature_counts(latin1: Column) -> list[Column]:
    """The ten opcode byte counts of the risk model, named ``n_<opcode>``."""
    return [byte_count(latin1, value).alias(f"n_{name}") for name, _, value in FEATURE_OPCODES]


def byte_counts(latin1: Column) -> Column:
    """Every byte value that occurs in the code and how often: an array of ``byte_value`` and ``n``."""
    chars = F.filter(F.array_distinct(F.split(latin1, "")), lambda ch: ch != "")
    count = lambda ch: (F.length(latin1) - F.length(F.replace(latin1, ch, F.lit("")))).cast("long")
    return F.transform(chars, lambda ch: F.struct(F.ascii(ch).alias("byte_value"), count(ch).alias("n")))


def opcode_name(byte_value: Column | str) -> Column:
    """Instruction mnemonic of a byte value 0..255."""
    names = F.array(*[F.lit(n) for n in opcode_names()])
    return F.element_at(names, as_col(byte_value) + 1)
