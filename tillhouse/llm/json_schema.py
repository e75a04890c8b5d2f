"""Validate JSON against a JSON Schema stored in a column, using only built-in Spark functions.

These keywords are checked, at any depth: ``type``, ``enum``, ``const``, ``required``,
``properties``, ``additionalProperties``, ``items``, ``uniqueItems``, and the bounds on numbers,
lengths and item counts. Others, such as ``pattern``, ``anyOf`` and ``$ref``, are ignored.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.llm.expressions import let

# Patterns that identify a type from its JSON text. Variants print whole numbers without a fraction.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "integer": r"^-?\d+(\.0)?$",
}


def violations(value: Column, schema_json: Column) -> Column:
    """Return a variant's sorted validation errors, such as ``$.stops[1].city: wrong_type``.

    The value is traversed breadth-first, using the number of opening braces in the schema to bound
    the depth. Returns null if either argument is null.
    """
    levels = array_repeat(lit(0), regexp_count(schema_json, lit(r"\{")) + 1)
    root = _make_node(lit("$"), value, try_parse_json(schema_json))

    def make_state(nodes: Column, errors: Column) -> Column:
        return struct(nodes.alias("nodes"), errors.alias("found"))

    def validate_level(acc: Column, _: Column) -> Column:
        errors = flatten(transform(acc["nodes"], _validate_node))
        children = flatten(transform(acc["nodes"], _get_child_nodes))
        return make_state(children, concat(acc["found"], errors))

    initial_state = make_state(array(root), array().cast("array<string>"))
    errors = aggregate(levels, initial_state, validate_level, lambda acc: acc["found"])
    return when(value.isNotNull(), sort_array(errors))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, sql_type: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$.{name}", sql_type)


def _get_object_members(node: Column) -> Column:
    return node["value"].try_cast("map<string, variant>")


def _has_type(value_json: Column, expected_type: Column) -> Column:
    """Check whether serialized JSON has the expected type; null if ``expected_type`` is null."""
    cases = (
        (expected_type == name) & value_json.rlike(pattern)
        for name, pattern in _TYPE_PATTERNS.items()
    )
    return reduce(or_, cases)


def _serialize_elements(value: Column) -> Column:
    """Serialize each element to canonical JSON; null if the value is not an array."""
    return transform(value.try_cast("array<variant>"), lambda element: to_json(element))


def _check_keyword(
    keyword: Column, constraint: Column, value: Column, value_json: Column
) -> Column:
    """Return the error code if the value violates the schema keyword, otherwise null."""
    types = coalesce(
        constraint.try_cast("array<string>"), array(constraint.try_cast("string"))
    )
    number = value_json.try_cast("double")
    bound = constraint.try_cast("double")
    length = when(value_json.startswith('"'), F.length(value.try_cast("string")))
    n_items = array_size(value.try_cast("array<variant>"))
    n_distinct = array_size(array_distinct(_serialize_elements(value)))
    rules = [
        (
            "type",
            ~exists(types, lambda name: _has_type(value_json, name)),
            "wrong_type",
        ),
        (
            "enum",
            ~array_contains(_serialize_elements(constraint), value_json),
            "not_in_enum",
        ),
        ("const", value_json != to_json(constraint), "not_the_constant"),
        ("minimum", number < bound, "below_minimum"),
        ("maximum", number > bound, "above_maximum"),
        ("exclusiveMinimum", number <= bound, "below_minimum"),
        ("exclusiveMaximum", number >= bound, "above_maximum"),
        ("minLength", length < bound, "too_short"),
        ("maxLength", length > bound, "too_long"),
        ("minItems", n_items < bound, "too_few_items"),
        ("maxItems", n_items > bound, "too_many_items"),
        (
            "uniqueItems",
            constraint.try_cast("boolean") & (n_distinct < n_items),
            "repeated_items",
        ),
    ]
    first, *rest = (
        (keyword == name, when(violated, error)) for name, violated, error in rules
    )
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def _validate_node(node: Column) -> Column:
    """Return a node's validation errors, saving work by evaluating only keywords in its schema."""
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def get_keyword_errors(value_json: Column) -> Column:
        def format_error(rule: Column) -> Column:
            return concat(
                path,
                lit(": "),
                _check_keyword(rule["key"], rule["value"], value, value_json),
            )

        keywords = map_entries(schema.try_cast("map<string, variant>"))
        return array_compact(transform(keywords, format_error))

    missing_keys = array_except(
        _get_keyword(node, "required", "array<string>"),
        map_keys(_get_object_members(node)),
    )
    missing_errors = transform(
        missing_keys, lambda key: format_string("%s.%s: missing", path, key)
    )
    return coalesce(
        concat(
            let(to_json(value), get_keyword_errors), coalesce(missing_errors, array())
        ),
        when(to_json(schema) == "false", array(concat(path, lit(": not_allowed")))),
        array(),
    )


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object member or array element that has a subschema."""

    def build_member_nodes(property_schemas: Column) -> Column:
        return transform(
            map_entries(_get_object_members(node)),
            lambda member: _make_node(
                concat_ws(".", node["path"], member["key"]),
                member["value"],
                coalesce(
                    property_schemas[member["key"]],
                    _get_keyword(node, "additionalProperties"),
                ),
            ),
        )

    element_nodes = transform(
        node["value"].try_cast("array<variant>"),
        lambda element, index: _make_node(
            format_string("%s[%d]", node["path"], index),
            element,
            _get_keyword(node, "items"),
        ),
    )
    properties = _get_keyword(node, "properties", "map<string, variant>")
    children = coalesce(let(properties, build_member_nodes), element_nodes, array())
    return F.filter(children, lambda child: child["schema"].isNotNull())
