"""Extract strictly typed values from JSON strings. For duplicate keys, the last value is used."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, schema_of_variant, when

_JSON_TYPES = {"int": "BIGINT", "bigint": "BIGINT", "string": "STRING"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def json_object_or_null(text: Column) -> Column:
    """Return ``text`` if it is exactly one well-formed JSON object, otherwise null."""

    def parses_with(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), text, lit(suffix))
        parsed = from_json(
            wrapped, "value string, unreadable string", _STRICT_JSON_OPTIONS
        )
        return parsed["unreadable"].isNull()

    # Spark ignores content after the first JSON value. Only a single value parses in both wrappers.
    return when(
        text.rlike(r"\A\s*\{")
        & parses_with('{"value":', "}")
        & parses_with('{"value":[', "]}"),
        text,
    )


def members(document: Column, keys: Iterable[str], within: str | None = None) -> Column:
    """Extract ``keys`` as a struct of variants, from the top level or the nested object ``within``.

    A field is null only if its key is absent.
    """
    schema = ", ".join(f"{key} variant" for key in keys)
    if within:
        return from_json(document, f"{within} struct<{schema}>", _STRICT_JSON_OPTIONS)[
            within
        ]
    return from_json(document, schema, _STRICT_JSON_OPTIONS)


def strict_cast(variant: Column, data_type: str) -> Column:
    """Cast a variant to ``int``, ``bigint`` or ``string``; return null if its JSON type differs."""
    return when(
        schema_of_variant(variant) == _JSON_TYPES[data_type],
        variant.try_cast(data_type),
    )
