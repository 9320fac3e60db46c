"""JSON parsing with strict syntax validation and lenient schema matching.

Schemas are DDL types whose scalar leaves should be `string`. A number, quoted or not, is then read as its
digits, and a nested array or object as JSON text. Use `tillhouse.functions.numbers` to convert these leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    expr,
    flatten,
    left,
    lit,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    transform,
    when,
)

# Accept standard JSON only. Input that does not match the schema is flagged in the corrupt record field `misfit`.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)

# Keys of the wrapper object, randomized so that the input cannot collide with or spoof them.
_VALUE_KEY = f"a{token_hex(8)}"
_CLOSING_KEY = f"z{token_hex(8)}"

# Matches decimals whose text would change in a round trip through a double: whole, tiny, high-precision or large.
_LOSSY_NUMBER_PATTERN = r"\.(?=\d+\s*[,}\]])(?:0+\D|000|\d{9}|(?<=\d{8}\.))"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variants, keeping the last value as `from_json` does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(column: str, schema: str) -> Column:
    """Parse a string column as `schema`, returning null unless it holds exactly one JSON value of that type.

    Spark's parsers ignore anything after the first value, so the input is wrapped as the first of two members
    of an object. Trailing content then causes a syntax error, adds a member or drops the second one.

    `from_json` is fast, but discards a whole array when one element does not match the schema, and reformats
    some numbers. These inputs fall back to variant parsing, whose cast nulls only the invalid field.
    """
    wrapped = f"""concat('{{"members":{{"{_VALUE_KEY}":', {column}, ',"{_CLOSING_KEY}":null}}}}')"""
    map_type = f"map<string,{schema}>"
    unwrap = f"if(map_keys({{0}}) = array('{_VALUE_KEY}', '{_CLOSING_KEY}'), map_values({{0}})[0], NULL)".format
    lossless_input = f"if({column} RLIKE r'{_LOSSY_NUMBER_PATTERN}', NULL, {wrapped})"
    fast_path = f"from_json({lossless_input}, 'struct<members:{map_type},misfit:string>', {_STRICT_JSON_OPTIONS})"
    variant_expr = (
        f"try_variant_get(try_parse_json({wrapped}), '$.members', '{map_type}')"
    )
    # Transforming a one-element array binds the parsed value to a name, so that it is parsed only once.
    fallback = f"transform(array({variant_expr}), careful -> {unwrap('careful')})[0]"
    is_valid = "quick IS NOT NULL AND quick.misfit IS NULL"
    return expr(
        f"transform(array({fast_path}), quick -> if({is_valid}, {unwrap('quick.members')}, {fallback}))[0]"
    )


def json_elements(column: str, element_schema: str) -> Column:
    """Parse a JSON array, returning an empty array if the input is null, empty, truncated or not an array."""
    return coalesce(parse_json(column, f"array<{element_schema}>"), array())


def json_length(column: str) -> Column:
    """Return the length of a JSON array, or 0 if the input is not a valid array."""
    return size(json_elements(column, "struct<>"))


def scalar_text(value: Column) -> Column:
    """Cast a scalar variant to a string, returning null for objects and arrays."""
    text = value.try_cast("string")
    is_nested = left(text, lit(1)).isin("{", "[") & (
        schema_of_variant(value) != "STRING"
    )
    return when(~is_nested, text)


def flatten_tree(
    roots: Column,
    get_children: Callable[[Column], Column],
    json_text: Column,
    node_type: str,
) -> Column:
    """Flatten `roots` and all their descendants in a nested JSON value into one array, at any depth.

    `get_children` maps a node of `node_type` to the array of its children. Each nesting level has at
    least one opening brace, so the brace count of `json_text` is an upper bound on the depth.
    """
    level_type = f"array<{node_type}>"

    def append_next_level(levels: Column, _: Column) -> Column:
        last_level = element_at(levels, -1)
        next_level = flatten(
            transform(last_level, lambda node: coalesce(get_children(node), array()))
        )
        return when(size(last_level) == 0, levels).otherwise(
            array_append(levels, next_level.cast(level_type))
        )

    steps = sequence(lit(0), regexp_count(json_text, lit(r"\{")))
    return aggregate(
        steps, array(roots).cast(f"array<{level_type}>"), append_next_level, flatten
    )
