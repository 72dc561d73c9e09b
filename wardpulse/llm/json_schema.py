"""SQL expressions that validate JSON values against JSON schemas supplied as data.

Supports the keywords ``type``, ``enum``, ``minimum``, ``maximum``, ``required``,
``additionalProperties`` (boolean only), ``properties`` and ``items``. Other keywords are ignored.
"""

from __future__ import annotations

# A single schema level. Subschemas remain variants until they are needed to validate a value.
SCHEMA_TYPE = (
    "struct<type: variant, enum: array<variant>, minimum: double, maximum: double, "
    "required: array<string>, additionalProperties: boolean, "
    "properties: map<string, variant>, items: variant>"
)
_NODES_TYPE = f"array<struct<value: variant, schema: {SCHEMA_TYPE}, path: string>>"


def max_depth_sql(schema_json: str) -> str:
    """Return SQL for an upper bound on a JSON schema's depth: its number of opening braces."""
    return f"length({schema_json}) - length(replace({schema_json}, '{{'))"


def violations_sql(value: str, schema: str, max_depth: str) -> str:
    """Return SQL that lists a variant's schema violations, such as ``wrong_type $.tags[1]``.

    ``value``, ``schema`` (of ``SCHEMA_TYPE``) and ``max_depth`` (see ``max_depth_sql``) are SQL
    expressions. A null schema accepts any value. The value is traversed breadth-first, so a single
    expression handles any nesting depth.
    """
    # Decode each value once and reuse it for all keyword checks.
    decoded_nodes = """transform(filter(walk.open, node -> node.schema IS NOT NULL), node -> named_struct(
        'value', node.value, 'schema', node.schema, 'path', node.path,
        'json', to_json(node.value), 'fields', try_cast(node.value AS map<string, variant>)))"""
    next_state = f"""transform(array({decoded_nodes}), nodes -> named_struct(
        'faults', concat(walk.faults, flatten(transform(nodes, node -> {_node_violations_sql("node")}))),
        'open', flatten(transform(nodes, node -> {_child_nodes_sql("node")}))))[0]"""
    return f"""aggregate(
        sequence(0, nvl({max_depth}, 0)),
        named_struct('faults', cast(array() AS array<string>),
                     'open', cast(array(struct({value}, {schema}, '$')) AS {_NODES_TYPE})),
        (walk, level) -> if(size(walk.open) = 0, walk, {next_state}),
        walk -> walk.faults)"""


def _node_violations_sql(node: str) -> str:
    """Return SQL for a decoded node's violations, excluding those of its children."""
    json, fields, schema, path = (
        f"{node}.{name}" for name in ("json", "fields", "schema", "path")
    )
    # A failed cast throws internally, which is slow, so only cast values that start like a number.
    number = f"if(contains('-0123456789', left({json}, 1)), try_cast({json} AS double), NULL)"
    actual_types = f"""CASE left({json}, 1)
        WHEN '"' THEN array('string') WHEN '{{' THEN array('object') WHEN '[' THEN array('array')
        WHEN 't' THEN array('boolean') WHEN 'f' THEN array('boolean') WHEN 'n' THEN array('null')
        ELSE if({number} % 1 = 0, array('number', 'integer'), array('number')) END"""
    allowed_types = (
        f"nvl(try_cast({schema}.type AS array<string>), array(string({schema}.type)))"
    )
    declared_keys = f"nvl(map_keys({schema}.properties), array())"
    checks = [
        f"""array(
            if(NOT arrays_overlap({actual_types}, {allowed_types}), 'wrong_type ' || {path}, NULL),
            if(NOT exists({schema}.enum, item -> to_json(item) = {json}),
               'not_in_enum ' || {path}, NULL),
            if({number} < {schema}.minimum OR {number} > {schema}.maximum,
               'out_of_range ' || {path}, NULL))""",
        f"""transform(array_except({schema}.required, map_keys({fields})),
            key -> 'missing ' || {path} || '.' || key)""",
        f"""transform(
            if(NOT {schema}.additionalProperties,
               array_except(map_keys({fields}), cast({declared_keys} AS array<string>)), NULL),
            key -> 'unexpected ' || {path} || '.' || key)""",
    ]
    return f"array_compact(flatten(array_compact(array({', '.join(checks)}))))"


def _child_nodes_sql(node: str) -> str:
    """Return SQL for a decoded node's fields or array items, each with its schema and path."""
    field_schema = f"try_element_at({node}.schema.properties, field.key)"
    fields = f"""transform(map_entries({node}.fields), field -> named_struct(
        'value', field.value, 'schema', try_cast({field_schema} AS {SCHEMA_TYPE}),
        'path', {node}.path || '.' || field.key))"""
    items = f"""transform(try_cast({node}.value AS array<variant>), (item, place) -> named_struct(
        'value', item, 'schema', try_cast({node}.schema.items AS {SCHEMA_TYPE}),
        'path', {node}.path || '[' || place || ']'))"""
    return f"coalesce({fields}, {items}, array())"
