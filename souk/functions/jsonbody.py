"""Decoding of raw JSON request bodies with Spark's built-in JSON and variant functions.

A body is accepted only when it is one JSON object. Values are typed the way
the request sender wrote them: a text field takes a JSON string's value (or
the JSON text of any other value), an integer field only a JSON integer, a
number field only a JSON number, a flag only a JSON boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: what Spark's reader would let pass is kept in the column of broken records.
_BROKEN = "_broken"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _BROKEN}
_NUMBER = r"-?[0-9][0-9.eE+-]*"


def _nothing_follows(b: Column) -> Column:
    """True when the text has no more after its first value.

    Spark's JSON functions stop after the first value of a text. So the body is also read as the
    only element of an array and as the only value of an object: text after the first object
    breaks one or the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), b, F.lit("}"))).isNotNull()
    return F.coalesce(alone & closed, F.lit(False))


def parse_members(keys: list[str], body="body") -> Column:
    """A struct of the variant values under ``keys`` when the body is exactly one JSON object, else NULL.

    Other keys are passed over, even if they are repeated.
    """
    b = F.col(body) if isinstance(body, str) else body
    members = F.from_json(b, ", ".join([*(f"`{k}` variant" for k in keys), f"{_BROKEN} string"]), _STRICT)
    return F.when(members.getField(_BROKEN).isNull() & _nothing_follows(b), members)


def parse_object(body="body") -> Column:
    """The body as a variant when it is exactly one JSON object, else NULL."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(parse_members([], b).isNotNull(), F.try_parse_json(b))


def object_keys(body="body") -> Column:
    """Top-level keys of a JSON object body in one streaming pass; NULL when it is no object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(b)


def member(obj: Column, key: str) -> Column:
    """The variant value under ``key``; NULL when the key is absent, a variant null when JSON null."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def has_key(obj: Column, key: str) -> Column:
    return member(obj, key).isNotNull()


def json_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID, OBJECT<...>."""
    return F.schema_of_variant(value)


def as_text(value: Column) -> Column:
    """A JSON string's value, the JSON text of any other value, NULL for null or absent."""
    return F.try_variant_get(value, "$", "string")


def member_texts(keys: list[str], body="body") -> Column:
    """A struct of the strings under ``keys``, all read in one pass over the body."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, ", ".join(f"`{k}` string" for k in keys), _STRICT)


def text_under(key: str, value: Column, texts: Column, body="body") -> Column:
    """Like ``as_text``, with a string taken from ``texts`` (see ``member_texts``) and other values' text from the body:
    numbers keep all digits as written, and objects the order of their keys."""
    kind, read = json_type(value), F.get_json_object(body, f"$.{key}")
    written = F.regexp_extract(body, rf'(?s).*(?<!\\)"{key}"\s*:\s*({_NUMBER})', 1)
    # The same key inside another value could come later; its number counts only if it is equal.
    same = written.try_cast("double") == F.try_variant_get(value, "$", "double")
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    # Nearly all values are strings; for them nothing is looked up in the body again.
    return F.when(kind != "STRING", F.when(number & same, written).otherwise(read)).otherwise(texts.getField(key))


def as_string_only(value: Column) -> Column:
    """A JSON string's value; NULL for anything else."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_int_only(value: Column) -> Column:
    """A JSON integer within int range; NULL for strings, fractions, out-of-range and others."""
    return F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def as_number_only(value: Column) -> Column:
    """A JSON number as a double; NULL for strings and others."""
    t = json_type(value)
    return F.when((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"),
                  F.try_variant_get(value, "$", "double"))


def as_boolean_only(value: Column) -> Column:
    """A JSON boolean; NULL for strings, numbers and others."""
    return F.when(json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def missing_keys(present: Column, keys: list[str]) -> Column:
    """The keys of ``keys`` absent from ``present`` (an array of key names), in the given order."""
    return F.array_except(F.array(*[F.lit(k) for k in keys]),
                          F.coalesce(present, F.array().cast("array<string>")))
