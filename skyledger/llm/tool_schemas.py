"""JSON Schema validation of tool call arguments, using column expressions on variants."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

# Maps each JSON Schema type to a regex for the corresponding `schema_of_variant` output.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))",
}
_SUPPORTED_KEYWORDS = {
    *(
        "type",
        "enum",
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
        "pattern",
        "items",
    ),
    *(
        "properties",
        "required",
        "additionalProperties",
        "title",
        "description",
        "default",
    ),
}


def validate_arguments(
    tool: Column, arguments: Column, schemas: Mapping[str, Schema]
) -> Column:
    """What is wrong with a call, as an array of texts such as `$.city: required`.

    `arguments` is a variant, or null if it wasn't JSON. A schema with a keyword that can't be
    checked here is refused rather than checked in part.
    """
    errors = F.when(arguments.isNull(), F.array(F.lit("malformed_arguments")))
    for name, schema in schemas.items():
        errors = errors.when(tool == name, _find_violations(arguments, schema, "$"))
    return errors.otherwise(F.array(F.lit("unknown_tool")))


def _find_violations(value: Column, schema: Schema, path: str) -> Column:
    """Return a variant's distinct schema violations. A missing value has none."""
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(f"Can't check {', '.join(sorted(unsupported))} at {path}")
    direct_violations = [
        F.when(cond, F.lit(msg))
        for msg, cond in _iter_violation_conditions(value, schema, path)
    ]
    violations = [F.array(*direct_violations).cast("array<string>")]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            _find_violations(
                _try_cast_variant(value, "map<string,variant>")[name],
                subschema,
                f"{path}.{name}",
            )
        )
    if "items" in schema:
        item_violations = F.transform(
            _try_cast_variant(value, "array<variant>"),
            lambda x: _find_violations(x, schema["items"], f"{path}[]"),
        )
        violations.append(F.coalesce(F.flatten(item_violations), F.array()))
    return F.array_distinct(F.array_compact(F.concat(*violations)))


def _iter_violation_conditions(
    value: Column, schema: Schema, path: str
) -> Iterator[tuple[str, Column]]:
    def has_type(*names: str) -> Column:
        return F.schema_of_variant(value).rlike(
            "|".join(_TYPE_PATTERNS[name] for name in names)
        )

    number = F.when(has_type("number"), _try_cast_variant(value, "double"))
    text = F.when(has_type("string"), _try_cast_variant(value, "string"))
    keys = F.map_keys(_try_cast_variant(value, "map<string,variant>"))
    checks = {
        "type": lambda names: ~has_type(
            *([names] if isinstance(names, str) else names)
        ),
        "enum": lambda choices: ~F.to_json(value).isin(
            list(map(_to_canonical_json, choices))
        ),
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "minLength": lambda min_length: F.length(text) < min_length,
        "maxLength": lambda max_length: F.length(text) > max_length,
        "pattern": lambda pattern: ~text.rlike(pattern),
    }
    for keyword, violates in checks.items():
        if keyword in schema:
            yield f"{path}: {keyword}", violates(schema[keyword])
    for name in schema.get("required", ()):
        yield f"{path}.{name}: required", ~F.array_contains(keys, name)
    if not isinstance(
        allows_additional := schema.get("additionalProperties", True), bool
    ):
        raise ValueError(f"Can't check a schema for additionalProperties at {path}")
    if not allows_additional:
        declared = list(schema.get("properties", ()))
        yield f"{path}: additionalProperties", F.exists(
            keys, lambda key: ~key.isin(declared)
        )


def _try_cast_variant(value: Column, type_name: str) -> Column:
    return F.try_variant_get(value, "$", type_name)


def _to_canonical_json(constant: Any) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(constant))))
