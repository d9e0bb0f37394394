"""Strict decoding of JSON payloads into typed fields, with a reason for each failure.

A payload decodes under these rules:

* null bytes, empty bytes or the JSON literal ``null`` give a *null payload*;
* otherwise the text must be exactly one JSON value (double-quoted strings, no
  trailing text) - else ``not_json``;
* that value must be an object - else ``not_object``;
* its names must all belong to the schema - else ``unknown_field``;
* field types must fit - else ``bad_type``.

Of a repeated name, the last value counts. Field kinds:

* ``"id"``: a string is kept, a number becomes its JSON text, null stays null;
  anything else is ``bad_type``;
* ``"text"``: a string is kept byte for byte; any other non-null JSON becomes its
  JSON text without white space outside strings. Fractions inside an object or a
  list are written anew (``1.50`` as ``1.5``), members keep their order;
* ``"epoch"``: must be a JSON integer; absent or null gives 0; strings and
  fractions are ``bad_type``.

Everything runs as built-in expressions; no Python runs per row. The text is parsed
wrapped in ``[...]`` and again as the member of an object, so that text after the
value, or a bare list of values, never passes for one value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

REASONS = ("not_json", "not_object", "unknown_field", "bad_type")

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class JsonField:
    """One named field of a payload schema: JSON name, output column and kind (id, text or epoch)."""

    name: str
    out: str
    kind: str


def _number_as_written(text: Column, name: str, value: Column) -> Column:
    """The number that member ``name`` holds, as ``text`` writes it: parsing turns 1.50 into 1.5."""
    written = F.regexp_extract_all(text, F.lit(rf'"\Q{name}\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda n: n.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), value)


def _value_and_bad(text: Column, name: str, kind: str) -> tuple[Column, Column]:
    """(value, is_bad_type) of member ``name``.

    Its type is STRING, BIGINT, DECIMAL(p,s), OBJECT<...> and so on, VOID for a JSON null, and null
    for an absent member and for an object that repeats a name.
    """
    value, kind_found = F.col("_json_texts")[name], F.col("_json_types")[name]
    fraction = F.coalesce(kind_found.startswith("DECIMAL") | kind_found.isin("DOUBLE", "FLOAT"), F.lit(False))
    as_text = F.when(fraction, _number_as_written(text, name, value)).otherwise(value)
    if kind == "id":
        return as_text, value.isNotNull() & ~fraction & ~F.coalesce(kind_found.isin("STRING", "BIGINT"), F.lit(False))
    if kind == "text":
        return as_text, F.lit(False)
    if kind == "epoch":
        whole = F.coalesce(kind_found == "BIGINT", F.lit(False))
        return F.when(whole, value.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")), value.isNotNull() & ~whole
    raise ValueError(f"unknown field kind {kind!r}")


def decode_json(
    df: DataFrame,
    value: str,
    schemas: Mapping[str, Sequence[JsonField]],
    selector: str | None = None,
) -> DataFrame:
    """Add ``payload_null``, ``reason`` and one column per output field, decoding binary or string ``value``.

    ``schemas`` maps a selector value (e.g. a topic name) to the payload schema of
    rows with that value; with ``selector`` None there must be exactly one
    schema. Output fields are null when the payload is null or fails, and for
    rows whose schema lacks them.

    Work is staged in columns so that each value is parsed once for all schemas;
    the per-schema choices are then cheap selections among finished columns.
    """
    text = F.col(value).cast("string")
    names = sorted({f.name for sch in schemas.values() for f in sch})
    members = lambda kind: F.from_json(text, StructType([StructField(n, kind) for n in names]), _STRICT)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    # A bracket within the value can end the list early; it can't also end an object.
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, bad string", _STRICT | {"columnNameOfCorruptRecord": "bad"})
    df = df.withColumns({"_json_list": listed, "_json_bad": whole["bad"], "_json_keys": F.json_object_keys(text)})
    df = df.withColumns({"_json_texts": members(StringType()), "_json_typed": members(VariantType())})
    types = F.struct(*(F.schema_of_variant(F.col("_json_typed")[n]).alias(n) for n in names))
    df = df.withColumn("_json_types", types)

    empty = F.col(value).isNull() | (F.length(F.col(value)) == 0)
    valid = F.coalesce(F.size("_json_list") == 1, F.lit(False)) & F.col("_json_bad").isNull()
    df = df.withColumn("payload_null", empty | (valid & F.get("_json_list", F.lit(0)).isNull()))
    payload_null = F.col("payload_null")

    temps = ["_json_list", "_json_bad", "_json_keys", "_json_texts", "_json_typed", "_json_types"]
    column = {}
    for i, (name, kind) in enumerate(sorted({(f.name, f.kind) for sch in schemas.values() for f in sch})):
        column[name, kind] = f"_json_value_{i}", f"_json_misfit_{i}"
        df = df.withColumns(dict(zip(column[name, kind], _value_and_bad(text, name, kind))))
        temps += column[name, kind]

    def per_schema(build):
        if selector is None:
            (only,) = schemas.values()
            return build(only)
        expr = None
        for sel, sch in schemas.items():
            cond = F.col(selector) == F.lit(sel)
            expr = F.when(cond, build(sch)) if expr is None else expr.when(cond, build(sch))
        return expr

    allowed = per_schema(lambda sch: F.array(*[F.lit(f.name) for f in sch]))
    unknown = F.size(F.array_except("_json_keys", allowed)) > 0
    bad_type = per_schema(lambda sch: reduce(or_, (F.col(column[f.name, f.kind][1]) for f in sch), F.lit(False)))
    reason = (
        F.when(payload_null, F.lit(None).cast("string"))
        .when(~valid, F.lit("not_json"))
        .when(F.col("_json_keys").isNull(), F.lit("not_object"))
        .when(unknown, F.lit("unknown_field"))
        .when(bad_type, F.lit("bad_type"))
    )
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull() & ~payload_null
    for out in dict.fromkeys(f.out for sch in schemas.values() for f in sch):
        def build(sch, out=out):
            found = [f for f in sch if f.out == out]
            return F.col(column[found[0].name, found[0].kind][0]) if found else F.lit(None)
        df = df.withColumn(out, F.when(ok, per_schema(build)))
    return df.drop(*temps)
