"""Parsing of JSON response bodies against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.functions.values import bind_once

_END_SENTINEL = "windfare_end_of_document"
_CORRUPT_RECORD = "windfare_damaged"


def is_successful_fetch() -> Column:
    """Return whether the fetch received a response with a non-error HTTP status."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def with_document(payloads: DataFrame, schema: str) -> DataFrame:
    """Add ``document``: the body parsed as ``schema``, or null unless it is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the body is parsed
    as the first element of an array whose second element must be an end sentinel.
    """
    wrapped_json = F.concat(F.lit("["), "body", F.lit(f',{{"{_END_SENTINEL}": true}}]'))
    document = _parse_lenient(wrapped_json, schema)
    if schema.startswith("struct<"):
        document = F.coalesce(_parse_strict(wrapped_json, schema), document)
    # The generator stops the optimiser from inlining the parse into downstream filters and re-evaluating it.
    return payloads.select("*", F.explode(F.array(document)).alias("document"))


def _parse_strict(wrapped_json: Column, schema: str) -> Column:
    """Parse with ``from_json``: the fast path for the common case where every field has its declared type."""
    wrapper_schema = f"parts array<{schema.removesuffix('>')}, {_END_SENTINEL}: boolean>>, {_CORRUPT_RECORD} string"
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD,
    }

    def extract_document(parsed: Column) -> Column:
        is_valid = (
            parsed[_CORRUPT_RECORD].isNull() & F.get(parsed.parts, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(parsed.parts, 0).dropFields(_END_SENTINEL))

    return bind_once(
        F.from_json(
            F.concat(F.lit('{"parts":'), wrapped_json, F.lit("}")),
            wrapper_schema,
            options,
        ),
        extract_document,
    )


def _parse_lenient(wrapped_json: Column, schema: str) -> Column:
    """Parse via a variant, whose cast sets fields of the wrong type to null and preserves the rest."""

    def extract_document(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, f"$[1].{_END_SENTINEL}", "boolean"),
            F.try_variant_get(parsed, "$[0]", schema),
        )

    return bind_once(F.try_parse_json(wrapped_json), extract_document)


def parse_documents(payloads: DataFrame, schema: str) -> DataFrame:
    """Return the payloads that contain a well-formed JSON object, replacing ``body`` with ``document``."""
    return (
        with_document(payloads, schema)
        .drop("body")
        .filter(F.col("document").isNotNull())
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    variant_schema = F.schema_of_variant(value)
    return (
        F.when(
            F.try_variant_get(value, "$", "map<string, boolean>").isNotNull(), "object"
        )
        .when(F.try_variant_get(value, "$", "array<boolean>").isNotNull(), "array")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )
