"""Strict JSON decoding of record payloads, as native column expressions.

A payload is kept only when a strict JSON object reader would bind it to the
declared record type with default settings:

* it is UTF-8 text holding one double-quoted JSON object; text after the
  closing brace is ignored;
* every field name is one of the schema's names, spelt exactly;
* every value converts to its field's type (see ``_convert``);
* a repeated field keeps its last value, and a missing field is null.

A null payload and the text ``null`` decode to no record and are dropped
without a reject. Anything else is a reject with the first reason that
applies: ``malformed``, ``unknown_field`` or ``bad_type``.

The whole decision runs inside the JVM: ``from_json`` into variant-typed
fields (so each value keeps its JSON type), ``json_object_keys`` for the field
names, and ``schema_of_variant``/``try_cast`` for the conversions. No Python
runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytime.schemas import RecordSpec

KEPT = "kept"
DROPPED_NULL = "null"
REJECTED = "rejected"

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"

_CORRUPT = "_corrupt_record"

# Strict parser options: no single quotes, no NaN or Infinity, no comments,
# no unquoted names, no leading zeros.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON whitespace around a document.
_JSON_SPACE = "[ \\t\\r\\n]*"
# Whitespace a string-to-number conversion trims (Java String.trim: code points up to U+0020).
_TRIMMED = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"

_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _parse_schema(spec: RecordSpec) -> str:
    fields = ", ".join(f"`{name}` VARIANT" for name in spec.json_names)
    return f"{fields}, `{_CORRUPT}` STRING"


def number_text(text: Column, name: str) -> Column:
    """The last number of the field ``name`` as the payload spells it; empty if it is not found.

    Only for objects without nested ones: the object ends at the first closing
    brace outside a string. Variants keep a number's value, not its spelling.
    """
    flat = F.regexp_extract(text, r'^[^{]*\{(?:"(?:[^"\\]|\\.)*+"|[^"{}])*+\}', 0)
    return F.regexp_extract(flat, rf'(?s).*"{name}"{_JSON_SPACE}:{_JSON_SPACE}(-?[0-9][0-9.eE+-]*)', 1)


def _convert(value: Column, vtype: Column, kind: str, spelt: Column) -> tuple[Column, Column, Column]:
    """Return (converted value, absent, blank text) for one variant field value.

    ``vtype`` is the value's type, ``spelt`` is the number as the payload has it; only branches that need it
    evaluate it, so other payloads are read once.

    The value converts when the result is not null, or when it is absent
    (missing or JSON null) or blank text (``""`` or ``"null"``); otherwise it
    is present but cannot be bound to the field type.

    * long: JSON integers within signed 64 bits; fractions truncated toward
      zero; integer text (trimmed) such as ``"123"``; ``""`` and ``"null"``
      give null. Booleans, other text, objects, arrays and numbers beyond 64
      bits do not convert.
    * string: strings and numbers as written; booleans as their text.
      Objects and arrays do not convert.
    * boolean: ``true``/``false``; the text ``"true"``/``"false"`` (also
      capitalised); integers of any size, where 0 is false and any other is true;
      ``""`` and ``"null"`` give null.
    """
    absent = value.isNull() | (vtype == F.lit("VOID"))
    is_integral = vtype.isin(*_INTEGRAL_TYPES)
    is_number = is_integral | vtype.startswith("DECIMAL") | vtype.isin("DOUBLE", "FLOAT")
    is_string = vtype == F.lit("STRING")
    # Text conversions are costly on long values; every use below sits in a
    # branch that only strings reach, so numbers and booleans never pay for it.
    trimmed = F.regexp_replace(value.try_cast("string"), _TRIMMED, "")
    blank_text = is_string & trimmed.isin("", "null")

    if kind == "long":
        converted = (
            F.when(absent, F.lit(None).cast("bigint"))
            .when(is_number, value.try_cast("bigint"))
            .when(is_string & trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
        )
    elif kind == "string":
        blank_text = F.lit(False)  # any text converts, so none needs the excuse
        converted = F.when(absent, F.lit(None).cast("string")).when(
            is_number, F.coalesce(F.nullif(spelt, F.lit("")), value.try_cast("string"))).when(
            is_string | (vtype == F.lit("BOOLEAN")), value.try_cast("string"))
    elif kind == "boolean":
        converted = (
            F.when(absent, F.lit(None).cast("boolean"))
            .when(vtype == F.lit("BOOLEAN"), value.try_cast("boolean"))
            .when(is_integral, value.try_cast("bigint") != F.lit(0))
            .when(is_number & spelt.rlike("^-?[0-9]+$"), F.lit(True))  # beyond 64 bits
            .when(is_string & trimmed.isin("true", "True"), F.lit(True))
            .when(is_string & trimmed.isin("false", "False"), F.lit(False))
        )
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return converted, absent, blank_text


def decode(df: DataFrame, spec: RecordSpec, payload: str = "payload", ignore_unknown: bool = False) -> DataFrame:
    """Add the decoding outcome of ``payload`` to every row of ``df``.

    With ``ignore_unknown`` fields outside the schema are passed over, whatever
    their value, instead of being a reason to reject.

    Adds ``decode_status`` (``kept``, ``null`` or ``rejected``), ``reason``
    (null unless rejected) and one typed column per field of ``spec`` (null
    unless kept). Works on batch and streaming DataFrames; holds no state.
    """
    raw = F.col(payload)
    text = raw.cast("string")
    utf8 = F.is_valid_utf8(raw)
    parsed = F.from_json(text, _parse_schema(spec), _PARSE_OPTIONS)
    keys = F.json_object_keys(text)

    # The parse sits behind a generator (inline of a one-element array), so the
    # optimizer cannot inline it into every later reference and re-parse the
    # payload once per field; each payload is parsed exactly once.
    parsed_once = F.inline(F.array(F.struct(
        utf8.alias("_utf8"),
        is_null_value(payload).alias("_is_null"),
        text.rlike(f"^{_JSON_SPACE}\\{{").alias("_is_object"),
        parsed.alias("_v"),
        keys.alias("_keys"),
    )))
    staged = df.select(*df.columns, parsed_once)

    # Field conversions also sit behind generators, so a filter on the outcome
    # cannot be pushed below them and evaluate them a second time. Each field has
    # its own: the code of all conversions together is too long for the JVM to
    # compile, and it would interpret it for every record. Types and unknown names
    # are asked for several times, so they are columns by then, as are the values.
    v = F.col("_v")
    allowed = F.array(*[F.lit(n) for n in spec.json_names])
    staged = staged.select(
        "*", (v.isNull() | v[_CORRUPT].isNotNull() | F.col("_keys").isNull()).alias("_unparsed"),
        *[v[field.json_name].alias(f"_json_{field.column}") for field in spec.fields],
        *[F.schema_of_variant(v[field.json_name]).alias(f"_type_{field.column}") for field in spec.fields])
    found = F.inline(F.array(F.struct(((F.col("_keys") != allowed) & (F.size(F.array_except(F.col("_keys"), allowed)) > 0)).alias("_unknown"))))
    staged = staged.select("*", found)
    outcomes = ["_utf8", "_is_null", "_is_object", "_unparsed", "_unknown"]
    for field in spec.fields:
        value, absent, blank = _convert(F.col(f"_json_{field.column}"), F.col(f"_type_{field.column}"), field.kind, number_text(text, field.json_name))
        names = [f"_val_{field.column}", f"_abs_{field.column}", f"_blank_{field.column}"]
        converted = F.inline(F.array(F.struct(*[c.alias(n) for c, n in zip((value, absent, blank), names)])))
        outcomes += names
        # The last one is all that is asked of the parsed value, so it goes no further:
        # its width would make Spark take the decoded rows for far smaller than they are.
        kept_on = [*df.columns, *outcomes[:-3]] if field is spec.fields[-1] else ["*"]
        staged = staged.select(*kept_on, converted)

    malformed = ~F.col("_utf8") | ~F.col("_is_object") | F.col("_unparsed")
    unknown = F.lit(False) if ignore_unknown else F.col("_unknown")
    all_ok = F.lit(True)
    for field in spec.fields:
        ok = F.col(f"_val_{field.column}").isNotNull() | F.col(f"_abs_{field.column}") | F.col(f"_blank_{field.column}")
        all_ok = all_ok & F.coalesce(ok, F.lit(False))

    reason = (
        F.when(F.col("_is_null"), F.lit(None).cast("string"))
        .when(malformed, F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(~all_ok, F.lit(BAD_TYPE))
    )
    staged = staged.withColumn("reason", reason)
    status = (F.when(F.col("_is_null"), F.lit(DROPPED_NULL))
              .when(F.col("reason").isNotNull(), F.lit(REJECTED)).otherwise(F.lit(KEPT)))
    kept = F.col("decode_status") == F.lit(KEPT)
    return staged.withColumn("decode_status", status).select(
        *df.columns,
        "decode_status",
        "reason",
        *[F.when(kept, F.col(f"_val_{field.column}")).alias(field.column) for field in spec.fields],
    )


def is_null_value(payload: str = "payload") -> Column:
    """True for a record without a value: a null payload or the JSON text ``null``."""
    raw = F.col(payload)
    return raw.isNull() | (F.btrim(raw.cast("string"), F.lit(" \t\r\n")) == F.lit("null"))


def payload_text(payload: str = "payload") -> Column:
    """Payload bytes as text, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(payload))


def field_types(payload: str = "payload") -> Column:
    """The fields of a JSON object, whatever the schema, as an array of (field, json_type); of repeated ones the last.

    The type is null, boolean, integer, fraction, string, object or array. A
    number is an integer if it has no fraction or exponent, whatever its size.
    """
    text = F.col(payload).cast("string")
    # Only numbers that are no 64-bit integers need their text, from a second reading.
    digits = lambda i: F.map_values(F.from_json(text, "map<string, string>", _PARSE_OPTIONS))[i].rlike("^-?[0-9]+$")

    def described(fields: Column) -> Column:
        names = F.map_keys(fields)

        def typed(kind: Column, i: Column) -> Column:
            json_type = (
                F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "BOOLEAN", "boolean")
                .when(kind == "STRING", "string").when(kind.isin(*_INTEGRAL_TYPES), "integer")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                .when(digits(i), "integer").otherwise("fraction")
            )
            return F.struct(names[i].alias("field"), json_type.alias("json_type"), i.alias("place"))

        last = lambda f: f["place"] == F.size(names) - F.array_position(F.reverse(names), f["field"])
        kinds = F.transform(F.map_values(fields), lambda value: F.schema_of_variant(value))
        kept = F.filter(F.transform(kinds, typed), last)
        return F.transform(kept, lambda f: F.struct(f["field"].alias("field"), f["json_type"].alias("json_type")))

    # As the element of an array the object is parsed once, not at every mention of it.
    return F.transform(F.array(F.from_json(text, "map<string, variant>", _PARSE_OPTIONS)), described)[0]
