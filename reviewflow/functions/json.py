"""Read fields of review documents held as variants.

Documents arrive as JSON text. ``parse_array`` turns a body into an array of
variants, and the readers below pull one path out of a document with the
typing rules of the review tables: text verbatim, numbers and booleans only
when the JSON value really is one, timestamps only in ISO form. Everything
stays in Spark's built-in expressions, so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as reported by schema_of_variant) that hold a number.
NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Text that reads as a plain decimal number, such as "6.5" or "10".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# ISO wall time with optional fraction and an optional UTC suffix.
WALL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_array(text: Column | str) -> Column:
    """``array<variant>`` of a JSON array body; NULL for anything else.

    Truncated text, an object or a scalar all give NULL, so callers can
    both test a body and explode it from this one expression. An object that
    repeats a key can't be a variant and is kept as its text; then the other
    elements of its array are parsed one by one.
    """
    text = _col(text)
    return F.coalesce(F.from_json(text, "array<variant>"), _parse_each(text))


def _parse_each(text: Column) -> Column:
    """The elements of an array, each parsed by itself.

    ``from_json`` gives elements as text without their quotes, so a string that
    holds JSON looks like a document. The array's own text tells them apart: the
    running position ``at`` is where an element begins in it.
    """
    written = F.get_json_object(text, "$")

    def add(done: Column, element: Column) -> Column:
        quoted = F.substr(written, done["at"], F.lit(1)) == '"'
        plain = F.coalesce(element, F.lit("null"))
        size = F.when(quoted, F.length(F.to_json(F.array(element))) - 2).otherwise(F.length(plain))
        parsed = F.when(quoted, element.cast("variant")).otherwise(F.coalesce(F.try_parse_json(plain), element.cast("variant")))
        return F.struct((done["at"] + size + 1).alias("at"), F.concat(done["values"], F.array(parsed)).alias("values"))

    start = F.struct(F.lit(2).alias("at"), F.array().cast("array<variant>").alias("values"))
    return F.aggregate(F.from_json(text, "array<string>"), start, add, lambda done: done["values"])


def is_document(doc: Column | str) -> Column:
    """Whether an element of an array is an object; other values have no fields to read."""
    return F.coalesce(json_kind(doc, "$").startswith("OBJECT"), F.lit(False))


def json_value(doc: Column | str, path: str) -> Column:
    """The variant at ``path``; NULL when the path is missing."""
    return F.try_variant_get(_col(doc), path, "variant")


def json_kind(doc: Column | str, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``VOID`` for null...)."""
    return F.schema_of_variant(json_value(doc, path))


def json_text(doc: Column | str, path: str) -> Column:
    """Text at ``path``: strings verbatim, numbers in shortest form (2.0 gives "2")."""
    return F.try_variant_get(_col(doc), path, "string")


def review_id_of(doc: Column | str) -> Column:
    """The review id as text; a numeric id becomes its digits, so 7 and "7" agree."""
    return json_text(doc, "$.id")


def json_number(doc: Column | str, path: str) -> Column:
    """A double from a JSON number or from text reading as a decimal number, else NULL."""
    kind = json_kind(doc, path)
    text = json_text(doc, path)
    return (
        F.when(kind.rlike(NUMERIC_KINDS), F.try_variant_get(_col(doc), path, "double"))
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def json_boolean(doc: Column | str, path: str) -> Column:
    """A JSON boolean; any other value (text, number, null) gives NULL."""
    return F.when(json_kind(doc, path) == "BOOLEAN", F.try_variant_get(_col(doc), path, "boolean"))


def wall_time(text: Column) -> Column:
    """Zone-less timestamp from ISO text, read as the wall time it shows."""
    stripped = F.regexp_replace(text, r"(Z|\+00:00)$", "")
    return F.when(text.rlike(WALL_TIME_TEXT), stripped.try_cast("timestamp_ntz"))


def json_wall_time(doc: Column | str, path: str) -> Column:
    """Timestamp at ``path`` when it is ISO text; other values give NULL."""
    return F.when(json_kind(doc, path) == "STRING", wall_time(json_text(doc, path)))


def compact_json(doc: Column | str, path: str = "$") -> Column:
    """Compact JSON text of the value at ``path`` (strings keep their quotes)."""
    return F.to_json(json_value(doc, path))


def is_present(doc: Column | str, path: str) -> Column:
    """True when the path exists and is not JSON null."""
    kind = json_kind(doc, path)
    return kind.isNotNull() & (kind != "VOID")
