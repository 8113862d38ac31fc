"""Column helpers over JSON text columns, built on Spark's ``VARIANT`` type.

A JSON string is parsed once with ``try_parse_json`` (text that does not parse
gives NULL) and fields are read with ``try_variant_get``, which keeps the work
inside whole-stage code generation.  Variant distinguishes an absent key
(SQL NULL) from a JSON ``null`` (a variant null), which several reports need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col: str | Column) -> Column:
    """JSON text -> VARIANT, NULL when the text does not parse."""
    return F.try_parse_json(_c(col))


def get(v: str | Column, path: str, dtype: str = "string") -> Column:
    """Field at ``path`` cast to ``dtype``; NULL when absent or not castable."""
    return F.try_variant_get(_c(v), path, dtype)


def node(v: str | Column, path: str) -> Column:
    """Sub-value at ``path`` as VARIANT (NULL when absent)."""
    return F.try_variant_get(_c(v), path, "variant")


def kind(v: str | Column, path: str) -> Column:
    """Upper-case JSON type of the value at ``path`` as Spark names it.

    ``STRING``, ``BIGINT``/``DECIMAL(..)``/``DOUBLE`` for numbers, ``BOOLEAN``,
    ``OBJECT<..>``, ``ARRAY<..>``, ``VOID`` for JSON null; NULL when absent.
    """
    return F.schema_of_variant(node(v, path))


def is_string(v: str | Column, path: str) -> Column:
    return kind(v, path) == F.lit("STRING")


def is_number(v: str | Column, path: str) -> Column:
    k = kind(v, path)
    return k.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | k.startswith("DECIMAL")


def is_json_null(v: str | Column, path: str) -> Column:
    """True when the key is present and holds JSON null."""
    return F.coalesce(F.is_variant_null(node(v, path)), F.lit(False))


def string_field(v: str | Column, path: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), get(v, path, "string"))


def number_field(v: str | Column, path: str) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    return F.when(is_number(v, path), get(v, path, "double"))


def numeric_text_field(v: str | Column, path: str) -> Column:
    """A JSON number, or a string that reads as a decimal number, as double."""
    text = get(v, path, "string")
    as_text = F.when(
        is_string(v, path) & F.trim(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
        F.trim(text).try_cast("double"),
    )
    return F.coalesce(number_field(v, path), as_text)


def string_map(v: str | Column, path: str = "$") -> Column:
    """A JSON object as ``map<string,string>`` (scalars as text, nested values as JSON)."""
    return F.try_variant_get(_c(v), path, "map<string,string>")


def to_text(v: str | Column) -> Column:
    """VARIANT -> compact JSON text."""
    return F.to_json(_c(v))


def edit_object(v: Column, change: Callable[[Column, Column], Column], keep: Callable[[Column], Column] | None = None) -> Column:
    """A VARIANT object with each value replaced by ``change(key, value)``, and only the keys that ``keep`` accepts.

    Anything but an object stays as it is.  Edits nest, so a field deep in a tree is changed by its path.
    """
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: keep(k)) if keep else fields
    return F.when(fields.isNotNull(), F.to_variant_object(F.transform_values(kept, change))).otherwise(v)


def edit_list(v: Column, change: Callable[[Column], Column]) -> Column:
    """A VARIANT array with each element replaced by ``change(element)``; anything but an array stays as it is."""
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.when(items.isNotNull(), F.to_variant_object(F.transform(items, change))).otherwise(v)
