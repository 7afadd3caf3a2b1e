"""Parse JSON response bodies against a schema, with consistent results regardless of body size.

Syntax errors and type mismatches are handled separately. Malformed JSON makes the whole response
null, while a type mismatch nulls only the affected field. Scalars are read as strings and then
cast, so ``"3"`` can be read as a number and ``3`` as a string. Objects and arrays are never coerced
to scalars.

Bodies are parsed as variants. The variant parser rejects duplicate keys and very long or deeply
nested values, so those bodies fall back to level-by-level parsing. For duplicate keys, the last
value is kept.

The helpers build SQL strings, which reach the JVM in one call regardless of schema size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_NO_LIMIT = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}')"""

# Parsers ignore trailing content after the first value. To detect it, wrap the body in an array
# whose second element is a sentinel that is only reached if the body ends cleanly. The sentinel
# is the body's own hash, so the body cannot spoof it.
_SENTINEL_EXPR = "xxhash64(body)"
_WRAPPED_BODY_EXPR = (
    f"""concat('[', body, ',{{"mark":', string({_SENTINEL_EXPR}), '}}]')"""
)

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"\s*+:)*+)(?:"({_STRING_CONTENT_PATTERN})"|([\d.eE+-]++))'
_BRACKET_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_CONTENT_PATTERN}")++'
# Much deeper than any schema field, and well within the 1,000 levels Spark can copy as a string.
_MAX_NESTING_DEPTH = 100


def _replace_leaf_types(dtype: DataType, leaf_type: str) -> str:
    """Return the DDL for ``dtype`` with scalars replaced by ``leaf_type``. Maps are unchanged."""
    if isinstance(dtype, StructType):
        return f"struct<{', '.join(f'`{x.name}`: {_replace_leaf_types(x.dataType, leaf_type)}' for x in dtype)}>"
    if isinstance(dtype, ArrayType):
        return f"array<{_replace_leaf_types(dtype.elementType, leaf_type)}>"
    return dtype.simpleString() if isinstance(dtype, MapType) else leaf_type


def _struct_expr(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{expr} AS `{name}`' for name, expr in fields.items())})"
    )


def _may_contain_nested_json(expr: str, dtype: DataType) -> str:
    """Build a predicate that checks whether any string leaf starts like an object or array."""
    if isinstance(dtype, StructType):
        return " OR ".join(
            _may_contain_nested_json(f"{expr}.`{x.name}`", x.dataType) for x in dtype
        )
    if isinstance(dtype, ArrayType):
        return f"exists({expr}, item -> {_may_contain_nested_json('item', dtype.elementType)})"
    return "false" if isinstance(dtype, MapType) else f"left({expr}, 1) IN ('[', '{{')"


def _variants_to_strings(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        fields = {
            x.name: _variants_to_strings(f"{expr}.`{x.name}`", x.dataType)
            for x in dtype
        }
        return _struct_expr(fields)
    if isinstance(dtype, ArrayType):
        return f"transform({expr}, item -> {_variants_to_strings('item', dtype.elementType)})"
    if isinstance(dtype, MapType):
        return expr
    return (
        f"if(schema_of_variant({expr}) RLIKE '^(OBJECT|ARRAY)', NULL, string({expr}))"
    )


def _from_json_expr(json_expr: str, schema_ddl: str) -> str:
    return f"from_json({json_expr}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})"


def _tagged_values_to_strings(expr: str, dtype: DataType) -> str:
    """Build an expression that parses type-tagged JSON, reading scalars as strings.

    In the input, strings are tagged as ``":text"`` and numbers as ``"7:"``.
    """
    if isinstance(dtype, StructType):
        parsed = _from_json_expr(
            expr, ", ".join(f"`{name}` string" for name in dtype.names)
        )
        fields = {
            x.name: _tagged_values_to_strings(f"item.`{x.name}`", x.dataType)
            for x in dtype
        }
        return f"transform(array({parsed}), item -> {_struct_expr(fields)})[0]"
    if isinstance(dtype, ArrayType):
        element_expr = _tagged_values_to_strings("item", dtype.elementType)
        return f"transform({_from_json_expr(expr, 'array<string>')}, item -> {element_expr})"
    if isinstance(dtype, MapType):
        placeholder = """CASE left(item, 1) WHEN ':' THEN '""' WHEN '{' THEN '{}' WHEN '[' THEN '[]'
            ELSE if(endswith(item, ':'), '0', coalesce(item, 'null')) END"""
        parsed = _from_json_expr(expr, "map<string, string>")
        return f"transform_values({parsed}, (name, item) -> parse_json({placeholder}))"
    return f"""CASE WHEN startswith({expr}, ':') THEN substr({expr}, 2)
        WHEN left({expr}, 1) NOT IN ('[', '{{') THEN string(try_parse_json(btrim({expr}, ':'))) END"""


def _depth_limited_body() -> str:
    """Build an expression that empties a valid body's innermost values if it nests too deeply."""
    opens = "int(token IN ('[', '{'))"
    closes = "int(token IN (']', '}'))"
    truncated = f"""aggregate(
        regexp_extract_all(body, r'{_BRACKET_TOKEN_PATTERN}', 0),
        struct(0 AS depth, '' AS text),
        (seen, token) -> struct(
            seen.depth + {opens} - {closes} AS depth,
            if(seen.depth - {closes} > {_MAX_NESTING_DEPTH}, seen.text, seen.text || token) AS text))"""
    parsed = _from_json_expr("'[' || body || ']'", "array<string>")
    return f"if({parsed} IS NULL, {truncated}.text, body)"


def _parse_tagged_body(schema: StructType) -> str:
    sentinel = (
        f"get({_from_json_expr(_WRAPPED_BODY_EXPR, 'array<struct<mark: bigint>>')}, 1)"
    )
    tagged_body = f"""regexp_replace({_depth_limited_body()}, r'{_NEXT_VALUE_PATTERN}', '$1"$3:$2"')"""
    is_object = rf"body RLIKE r'^\s*\{{' AND {sentinel}.mark = {_SENTINEL_EXPR}"
    return f"if({is_object}, {_tagged_values_to_strings(tagged_body, schema)}, NULL)"


def with_parsed_reply(
    pages: DataFrame, schema: StructType, wanted: Column
) -> DataFrame:
    """Parse ``body`` into a typed ``reply`` column for pages matching the ``wanted`` condition.

    ``reply`` is null for other pages and for bodies that are not a single, complete JSON object.
    Map values are variants, and only their JSON type is guaranteed to be preserved.
    """

    def evaluate_once(expr: str) -> Column:
        # The generator blocks predicate pushdown, so filters do not re-evaluate the expression.
        return F.explode(F.array(F.when(wanted, F.expr(expr))))

    def extract_body(leaf_type: str) -> str:
        return f"try_variant_get(framed, '$[0]', '{_replace_leaf_types(schema, leaf_type)}')"

    is_complete = f"try_variant_get(framed, '$[1].mark', 'bigint') = {_SENTINEL_EXPR}"
    scalars_only = f"transform(array({extract_body('variant')}), item -> {_variants_to_strings('item', schema)})[0]"
    strings_expr = f"""CASE WHEN texts IS NULL THEN {_parse_tagged_body(schema)}
        WHEN {_may_contain_nested_json("texts", schema)} THEN {scalars_only} ELSE texts END"""
    return (
        pages.withColumn(
            "framed", evaluate_once(f"try_parse_json({_WRAPPED_BODY_EXPR})")
        )
        .withColumn(
            "texts", evaluate_once(f"if({is_complete}, {extract_body('string')}, NULL)")
        )
        .select(
            *pages.columns,
            evaluate_once(f"try_cast({strings_expr} AS {schema.simpleString()})").alias(
                "reply"
            ),
        )
    )
