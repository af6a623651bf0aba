"""Typed reads of fields from JSON text, as built-in column expressions.

Records arrive as JSON text whose values may be typed loosely: integers as
JSON integers, whole-number floats (``101.0``) or numeric strings
(``" 101"``). These helpers parse the text once into a VARIANT and read each
field with its JSON type checked, all inside the JVM (no Python UDF).

Field states: *missing* (no such key), *null* (JSON null), or a value that
either converts to the wanted type or is *invalid*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# Optionally signed decimal digits, surrounded by optional white space.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A calendar date written exactly as YYYY-MM-DD.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO-8601 date-time that carries a UTC offset (Z or +hh:mm).
# The basic form without dashes and colons is put into this form first.
_INSTANT_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
                 r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


# Stands behind a text to show that a parser got to its end.
_END = "end of the text"

# Spark's reader also takes single quotes and NaN, which are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole(text: Column | str) -> Column:
    """The text of a JSON value that makes up all of ``text``; NULL for anything else.

    Spark's parsers stop after the first value. Here the text is read as the
    first element of an array whose second one marks the end, so text after the
    value, a bracket too many, single quotes, NaN or Infinity make it NULL.
    Repeated keys are allowed.
    """
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]'))
    parts = F.from_json(wrapped, "array<string>", STRICT)
    complete = F.filter(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == _END))
    return F.get(F.get(complete, F.lit(0)), F.lit(0))


def elements(array: Column | str) -> Column:
    """The JSON text of each element of a JSON array, text elements in quotes.

    Spark gives text elements without their quotes, so the array is also written
    as one text, in which each element's first character tells its kind.
    """
    bare = F.from_json(_col(array), "array<string>", STRICT)
    # With two more elements, an array of one is written with its brackets too.
    longer = F.regexp_replace(_col(array), r"\]\s*$", ",0,0]")

    def walk(written: Column) -> Column:
        def step(done: Column, element: Column) -> Column:
            listed = F.to_json(F.array(element))
            quoted = F.substr(listed, F.lit(2), F.char_length(listed) - 2)
            is_text = F.substr(written, done["at"], F.lit(1)) == '"'
            own = F.when(element.isNull(), "null").when(is_text, quoted).otherwise(element)
            return F.struct((done["at"] + F.char_length(own) + 1).alias("at"), F.concat(done["found"], F.array(own)).alias("found"))

        start = F.struct(F.lit(2).alias("at"), F.array().cast("array<string>").alias("found"))
        return F.aggregate(bare, start, step, lambda done: done["found"])

    return F.get(F.transform(F.array(F.get_json_object(longer, "$[*]")), walk), F.lit(0))


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL when the text is not one valid JSON value.

    A repeated key keeps its last value where the session allows repeated keys
    (``spark.sql.variant.allowDuplicateKeys``, set by ``build_session``).
    """
    return F.try_parse_json(whole(text))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(v: Column, name: str) -> Column:
    """The VARIANT value of one top-level field; SQL NULL when missing."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """The JSON type of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def present(value: Column) -> Column:
    """True when the field exists, a JSON null included."""
    return value.isNotNull()


def as_integer(value: Column, t: Column | None = None) -> Column:
    """A JSON integer, whole-number float or integer string as BIGINT.

    NULL for JSON null, fractions, other types, text that is not an optionally
    signed decimal integer, and values outside the 64-bit range. ``t`` is the
    value's ``kind`` when already computed.
    """
    t = kind(value) if t is None else t
    text = F.try_variant_get(value, "$", "string")
    dec = F.try_variant_get(value, "$", "decimal(38,18)")
    dbl = F.try_variant_get(value, "$", "double")
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               F.try_variant_get(value, "$", "bigint"))
        .when(t.startswith("DECIMAL") & (dec == F.floor(dec)), dec.try_cast("bigint"))
        .when(t.isin("DOUBLE", "FLOAT") & (dbl == F.floor(dbl)) & (F.abs(dbl) < 9.2e18),
              dbl.cast("bigint"))
        .when((t == "STRING") & text.rlike(_INT_TEXT), F.trim(text).try_cast("bigint"))
    )


def as_int32(value: Column, t: Column | None = None) -> Column:
    """``as_integer`` restricted to the 32-bit range, as INT."""
    n = as_integer(value, t)
    return F.when(n.between(INT32_MIN, INT32_MAX), n.cast("int"))


def as_text(value: Column, t: Column | None = None) -> Column:
    """A JSON string's text, kept exactly; NULL for any other JSON type."""
    t = kind(value) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(value, "$", "string"))


def as_date(value: Column, t: Column | None = None) -> Column:
    """A JSON string naming a real date as YYYY-MM-DD, as DATE."""
    text = as_text(value, t)
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def as_instant(value: Column, t: Column | None = None) -> Column:
    """A JSON string holding an ISO-8601 date-time with a UTC offset, as TIMESTAMP."""
    text = F.regexp_replace(as_text(value, t), r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})", "$1-$2-$3T$4:$5")
    text = F.regexp_replace(text, r"(T\d{2}:\d{2})(\d{2})", "$1:$2")
    timed = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(_INSTANT_TEXT), timed.try_cast("timestamp"))

