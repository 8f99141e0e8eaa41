"""Voucher rule values: one value stored bare, several as a JSON array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencekit.functions.text import strip_ws

_INTEGER = r"^-?[0-9]+$"


def _json_quote(v: Column) -> Column:
    quoted = F.to_json(F.array(v))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def encode_values(values: Column, always_array: bool = False) -> Column:
    """array<string> -> stored rule text.

    A single value is stored bare unless ``always_array``; several values
    become a JSON array where integer-looking values are unquoted.
    """
    items = F.transform(values, lambda v: F.when(v.rlike(_INTEGER), v).otherwise(_json_quote(v)))
    as_array = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    if always_array:
        return as_array
    return F.when(F.size(values) == 1, F.element_at(values, 1)).otherwise(as_array)


def decode_values(stored: Column) -> Column:
    """Stored rule text -> array<string> of trimmed values.

    A JSON array of numbers or strings is read element-wise; a text that looks
    like an array but does not parse is one whole value; anything else is a
    bare single value.
    """
    s = strip_ws(stored)
    parsed = F.from_json(s, "array<string>")
    looks_array = s.startswith("[") & s.endswith("]")
    elements = F.filter(F.transform(parsed, lambda v: strip_ws(v)), lambda v: v.isNotNull() & (v != ""))
    return (
        F.when(s.isNull() | (s == ""), F.array().cast("array<string>"))
        .when(looks_array & parsed.isNotNull(), elements)
        .otherwise(F.array(s))
    )
