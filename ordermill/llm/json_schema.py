"""Validate JSON values against a JSON Schema compiled to Spark expressions over variant columns."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions that match the canonical JSON serialisation of each type.
TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}

ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "items",
        "minItems",
        "maxItems",
    ),
}


def find_violations(value: Column, schema: Mapping, path: str) -> Column:
    """Return a variant's schema violations as ``<path>: <keyword>``. A missing value has none.

    Keywords outside ``KEYWORDS`` and ``ANNOTATIONS`` raise ``ValueError`` instead of being ignored.
    """
    if unknown := set(schema) - KEYWORDS - ANNOTATIONS:
        raise ValueError(
            f"unsupported keywords in the schema of {path}: {sorted(unknown)}"
        )
    checks = (
        F.when(fails, F.lit(f"{path}: {rule}")) for rule, fails in _rules(value, schema)
    )
    violations = [F.array_compact(F.array(*checks).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(_as_map(value)[name], subschema, f"{path}.{name}")
        )
    if subschema := schema.get("items"):
        per_item = F.transform(
            _as_array(value), lambda x: find_violations(x, subschema, f"{path}[]")
        )
        violations.append(F.coalesce(F.array_distinct(F.flatten(per_item)), F.array()))
    return F.concat(*violations)


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _rules(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield the name and failure condition of each rule, without recursing into subschemas."""
    json_text = F.to_json(value)
    number = F.when(json_text.rlike(TYPE_PATTERNS["number"]), value.try_cast("double"))
    string = F.when(json_text.rlike(TYPE_PATTERNS["string"]), value.try_cast("string"))
    if types := schema.get("type"):
        types = [types] if isinstance(types, str) else types
        yield "type", ~json_text.rlike("|".join(TYPE_PATTERNS[name] for name in types))
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield "enum", ~json_text.isin(allowed)
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in [
        ("minimum", "maximum", number),
        ("minLength", "maxLength", F.length(string)),
        ("minItems", "maxItems", F.array_size(_as_array(value))),
    ]:
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]
    for name in schema.get("required", []):
        yield f"required {name}", ~F.map_contains_key(_as_map(value), name)
    if isinstance(
        allow_additional := schema.get("additionalProperties", True), Mapping
    ):
        raise ValueError("additionalProperties must be true or false")
    if not allow_additional:
        keys = F.map_keys(_as_map(value))
        declared_keys = list(schema.get("properties", {}))
        yield "additionalProperties", F.exists(
            keys, lambda name: ~name.isin(declared_keys)
        )
