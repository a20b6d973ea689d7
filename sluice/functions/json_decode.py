"""Strict decoding of JSON message values against a fixed field list.

The value is parsed once into a VARIANT object (``try_parse_json``) and each
field's JSON type is read with ``schema_of_variant``, all inside the JVM. A
message is valid when the value is a JSON object whose keys all belong to the
field list and every field has an accepted type:

* ``string``  - a JSON string or null; absent means null.
* ``decimal`` - a JSON number, or a string holding a plain decimal number;
  null or absent decodes to 0.
* ``integer`` - a JSON integer that fits in 64 bits, or a string holding one;
  null or absent decodes to 0.

A ``decimal`` field also gets an ``<name>_exact`` column holding the value as
sent, as an exact decimal, for sums and comparisons that must not drift. It is
null for a value that this decimal cannot hold exactly.

Anything else (null or empty value, malformed or truncated JSON, trailing
text, a non-object, an unknown key, another type) makes the message invalid:
every decoded field is null and ``error`` names the first failed check.
Strings are kept exactly as sent.

The decode is staged as successive projections: the parse, then per-field
type and text, then the checks. Each stage refers to the previous one's
columns, so the JSON is parsed once per row rather than once per reference
inside conditional branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Exact form of decimal fields: enough scale for cents and beyond, and room
# for sums of many amounts.
EXACT_TYPE = "decimal(30,8)"


def _checks(kind: str, field: Column, jtype: Column, text: Column) -> tuple[Column, Column]:
    """Return (type is acceptable, decoded value) for one field."""
    missing = field.isNull() | (jtype == F.lit("VOID"))
    if kind == "string":
        return missing | (jtype == F.lit("STRING")), F.when(jtype == F.lit("STRING"), text)
    if kind == "decimal":
        is_number = jtype.isin(*_NUMBER_TYPES) | jtype.startswith("DECIMAL")
        is_text = (jtype == F.lit("STRING")) & text.rlike(_DECIMAL_TEXT)
        value = (F.when(missing, F.lit(0.0))
                 .when(is_number, F.variant_get(field, "$", "double"))
                 .when(is_text, text.try_cast("double")))
        return missing | is_number | is_text, value
    if kind == "exact":
        # The same field as an exact decimal, for sums that must not drift.
        is_number = jtype.isin(*_NUMBER_TYPES) | jtype.startswith("DECIMAL")
        is_text = (jtype == F.lit("STRING")) & text.rlike(_DECIMAL_TEXT)
        value = (F.when(missing, F.lit(0).cast(EXACT_TYPE))
                 .when(is_number, F.try_variant_get(field, "$", EXACT_TYPE))
                 .when(is_text, text.try_cast(EXACT_TYPE)))
        # Rounding to the decimal's scale shows in the value as a double.
        value = F.when(missing | (value.cast("double") == text.try_cast("double")), value)
        return missing | is_number | is_text, value
    if kind == "integer":
        as_long = text.try_cast("bigint")
        is_number = jtype.isin(*_INTEGER_TYPES)
        is_text = (jtype == F.lit("STRING")) & text.rlike(_INTEGER_TEXT) & as_long.isNotNull()
        value = (F.when(missing, F.lit(0).cast("bigint"))
                 .when(is_number, F.variant_get(field, "$", "bigint"))
                 .when(is_text, as_long))
        return missing | is_number | is_text, value
    raise ValueError(f"unknown field kind {kind!r}")


# Follows the value inside an array, so that text after the value shows.
_END = "#end#"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; its last value counts. Call it before :func:`parse_whole_json`."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_whole_json(value: Column) -> Column:
    """Parse a text as ``[<value>, "#end#"]``; null unless it is one JSON value and nothing more."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(wrapped, "$[1]", "string") == _END) & ~value.contains(f'"{_END}"]')
    return F.when(alone, wrapped)


def decode_json_columns(df: DataFrame, value: str, fields: dict[str, str],
                        names: dict[str, str]) -> DataFrame:
    """Add the decoded fields (named by ``names``), ``valid`` and ``error`` to ``df``.

    ``fields`` maps wire names to kinds (see module doc); ``names`` maps wire
    names to output column names.
    """
    accept_repeated_keys(df.sparkSession)
    keep = df.columns
    stage = df.select("*", parse_whole_json(F.col(value)).alias("__parsed"))
    stage = stage.select("*", F.try_variant_get(F.col("__parsed"), "$[0]", "map<string,variant>")
                         .alias("__obj"))
    per_field = []
    for i, wire in enumerate(fields):
        per_field += [F.col("__obj")[wire].alias(f"__f{i}")]
    stage = stage.select("*", *per_field)
    typed = []
    for i, _ in enumerate(fields):
        f = F.col(f"__f{i}")
        typed += [F.schema_of_variant(f).alias(f"__t{i}"),
                  F.variant_get(f, "$", "string").alias(f"__s{i}")]
    stage = stage.select("*", *typed)

    known = F.lit(0)
    oks, vals = [], []
    for i, (wire, kind) in enumerate(fields.items()):
        f = F.col(f"__f{i}")
        known = known + F.when(f.isNotNull(), 1).otherwise(0)
        ok, val = _checks(kind, f, F.col(f"__t{i}"), F.col(f"__s{i}"))
        oks.append((wire, ok))
        vals.append(val.alias(f"__v{i}"))
    v = F.col(value)
    error = (F.when(v.isNull(), F.lit("null value"))
             .when(F.col("__parsed").isNull(), F.lit("malformed json"))
             .when(F.col("__obj").isNull(), F.lit("not a json object"))
             .when(F.size(F.col("__obj")) != known, F.lit("unknown field")))
    for wire, ok in oks:
        error = error.when(~ok, F.lit(f"bad type for {wire}"))
    exact = []
    for i, (wire, kind) in enumerate(fields.items()):
        if kind == "decimal":
            _, val = _checks("exact", F.col(f"__f{i}"), F.col(f"__t{i}"), F.col(f"__s{i}"))
            exact.append(val.alias(f"__x{i}"))
    stage = stage.select(*keep, *vals, *exact, error.alias("error"))

    valid = F.col("error").isNull()
    out = [F.when(valid, F.col(f"__v{i}")).alias(names[w]) for i, w in enumerate(fields)]
    out += [F.when(valid, F.col(f"__x{i}")).alias(f"{names[w]}_exact")
            for i, (w, kind) in enumerate(fields.items()) if kind == "decimal"]
    return stage.select(*keep, *out, valid.alias("valid"), "error")
