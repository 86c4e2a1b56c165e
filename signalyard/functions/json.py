"""JSON column expressions built on Spark's variant type.

``try_parse_json`` gives one parse per message that serves validity checks,
type checks and field access, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that count as JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(value: Column | str) -> Column:
    """Variant of a JSON string, null when the text is not valid JSON."""
    return F.try_parse_json(F.col(value) if isinstance(value, str) else value)


def parse_once(df: DataFrame, value: str, out: str) -> DataFrame:
    """Adds ``out``, the parsed variant of ``value``, computed once per row.

    A filter on fields of a projected variant is pushed below the projection
    with the parse inlined into every field reference, which would parse the
    text once per reference.  Generated columns are not inlined into
    filters, so the parse is produced by a one-element ``inline``."""
    return df.select("*", F.inline(F.array(F.struct(F.try_parse_json(F.col(value)).alias(out)))))


# What the JSON standard allows and no more.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_as(value: Column, schema: str) -> Column:
    """``value`` read as an object of ``schema``, null unless it is one valid
    JSON object and nothing else.

    The text is parsed once, as a field of an object whose last field is a
    hash of the text: this is only found there if ``value`` ended as it
    should."""
    mark = F.xxhash64(value)
    text = F.concat(F.lit('{"object":'), value, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    read = F.from_json(F.when(value.rlike(r"^[ \t\r\n]*\{"), text), f"struct<object: {schema}, mark: bigint>", STRICT)
    return F.get(F.filter(F.array(read), lambda x: x["mark"] == mark), F.lit(0))["object"]


def is_object(value: Column) -> Column:
    """True when ``value`` is one valid JSON object and nothing else."""
    return object_as(value, "string").isNotNull()


def vtype(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<..>``)."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = vtype(v)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def is_string(v: Column) -> Column:
    return vtype(v) == "STRING"


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """Field at a JSON path, cast to ``type_``; null when absent or not
    castable."""
    return F.try_variant_get(v, path, type_)


def fields_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Adds the given columns, each computed once per row (see
    ``parse_once``): later filters on them are not expanded into their
    defining expressions."""
    packed = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select("*", F.inline(F.array(packed)))
