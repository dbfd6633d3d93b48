"""JSON as Variant: parse once, then read paths telling absent keys from JSON nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows only these four characters as insignificant white space.
_OBJECT_START = r"^[ \t\n\r]*\{"

# Variant type names (schema_of_variant) of JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it parses completely as one JSON object, else NULL.

    The parser stops after the first value and ignores what follows. So the text is parsed as
    the first element of an array with a mark behind it: anything left over after the object
    keeps the mark from being the second element."""
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    whole = F.try_variant_get(marked, "$[1]", "string") == "end"
    return F.when(
        F.regexp_like(text, F.lit(_OBJECT_START)) & whole, F.try_variant_get(marked, "$[0]", "variant")
    )


def array_at(v: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def node(v: Column, path: str) -> Column:
    """The Variant at ``path``: SQL NULL when absent (a missing key, or a parent that is null or
    not an object), a Variant null when the leaf is JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_absent(v: Column, path: str) -> Column:
    return node(v, path).isNull()


def text_at(v: Column, path: str) -> Column:
    """The leaf at ``path`` as text: strings as-is, numbers and booleans as their JSON text,
    NULL for JSON null or an absent path."""
    return F.try_variant_get(v, path, "string")


def json_type(v: Column) -> Column:
    """Variant type name of a value (STRING, BIGINT, OBJECT<...>, VOID for JSON null, ...)."""
    return F.schema_of_variant(v)


def string_at(v: Column, path: str) -> Column:
    """The leaf at ``path`` only when it is a JSON string."""
    n = node(v, path)
    return F.when(json_type(n) == F.lit("STRING"), F.variant_get(n, "$", "string"))


def int_at(v: Column, path: str) -> Column:
    """The leaf at ``path`` as INT only when it is a JSON number."""
    n = node(v, path)
    return F.when(F.regexp_like(json_type(n), F.lit(_NUMBER_TYPE)), F.try_variant_get(n, "$", "int"))


def to_json_keep_nulls(*cols: Column) -> Column:
    """JSON object text of the named columns, writing NULL as JSON null rather than omitting it."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_parse(text: Column, schema: str | None = None) -> Column:
    """Decode JSON text: to a struct/array of ``schema`` when given (absent keys and JSON
    nulls both become NULL), else to Variant (NULL when the text is not valid JSON), which
    keeps absent keys and nulls apart."""
    if schema is not None:
        return F.from_json(text, schema)
    return F.try_parse_json(text)
