"""Discover the fields in API responses to detect schema drift: new fields and changed types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    inline,
    left,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from tillhouse.functions.json_text import flatten_tree
from tillhouse.operators.rows import repartition_if_small
from tillhouse.sources import api

_FIELD_SCHEMA = "struct<path:string,value:variant>"

# The first character of a JSON value determines its type; anything not listed here is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def discover_fields(pages: DataFrame) -> DataFrame:
    """Count each stream's records by flattened column and JSON type, without a predefined schema.

    Records with the same inferred schema have the same fields, so they are counted first and only one
    sample per schema is flattened. Flattening happens within the row and handles any nesting depth.
    """
    schema_samples = (
        _explode_records(pages)
        .groupBy("stream", schema_of_variant("record"))
        .agg(
            count("*").alias("records"),
            F.min("page_id").alias("page_id"),
            any_value("record").alias("example"),
        )
    )
    fields = nested_fields("example")
    return (
        schema_samples.select(
            "stream",
            "records",
            "page_id",
            inline(array_distinct(transform(fields, _describe_field))),
        )
        .filter("column_name IS NOT NULL AND json_type != 'object'")
        .groupBy("stream", "column_name", "json_type")
        .agg(F.sum("records").alias("records"), F.min("page_id").alias("first_page_id"))
    )


def nested_fields(column_name: str) -> Column:
    """Return (path, value) structs for a variant column and all its nested fields, joining path segments with '_'."""
    root = expr(f"array(named_struct('path', string(NULL), 'value', {column_name}))")
    return flatten_tree(root, _object_fields, to_json(column_name), _FIELD_SCHEMA)


def _explode_records(pages: DataFrame) -> DataFrame:
    record_arrays = [
        when(
            col("stream") == stream.name,
            api.extract_page_elements(stream.envelope, "variant"),
        )
        for stream in api.STREAMS.values()
    ]
    return repartition_if_small(pages).select(
        "stream", "page_id", explode(coalesce(*record_arrays)).alias("record")
    )


def _object_fields(field: Column) -> Column:
    """Return the child fields of a JSON object, or null for any other value."""
    entries = map_entries(try_variant_get(field["value"], "$", "map<string,variant>"))
    return transform(
        entries,
        lambda entry: struct(
            concat_ws("_", field["path"], entry["key"]).alias("path"),
            entry["value"].alias("value"),
        ),
    )


def _describe_field(field: Column) -> Column:
    type_map = create_map(
        *[lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair]
    )
    json_type = try_element_at(type_map, left(to_json(field["value"]), lit(1)))
    return struct(
        lower(field["path"]).alias("column_name"),
        coalesce(json_type, lit("number")).alias("json_type"),
    )
