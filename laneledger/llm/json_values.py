"""Strict JSON parsing, canonical serialization and JSON Schema validation."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from json.encoder import encode_basestring
from typing import Any

# Values nested deeper than this are rejected, so recursive traversals cannot overflow the stack.
MAX_DEPTH = 64

_TYPE_CHECKS = {
    "null": lambda value: value is None,
    "boolean": lambda value: isinstance(value, bool),
    "number": lambda value: type(value) in (int, float),
    "integer": lambda value: type(value) in (int, float) and value == int(value),
    "string": lambda value: isinstance(value, str),
    "array": lambda value: isinstance(value, list),
    "object": lambda value: isinstance(value, dict),
}
# Keywords that validate a single value: keyword -> (applicable type, validator(value, argument)).
_KEYWORD_VALIDATORS = {
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "enum": (None, lambda value, allowed: canonical(value) in map(canonical, allowed)),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, min_length: len(value) >= min_length),
    "maxLength": ("string", lambda value, max_length: len(value) <= max_length),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, min_items: len(value) >= min_items),
    "maxItems": ("array", lambda value, max_items: len(value) <= max_items),
    "uniqueItems": (
        "array",
        lambda value, required: not required or _all_unique(value),
    ),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "properties",
    "required",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse(text: str) -> Any:
    """Parse JSON strictly.

    Raises `ValueError` for malformed JSON, duplicate keys, non-finite numbers or excessive nesting.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_require_unique_keys,
            parse_float=_parse_finite_float,
            parse_constant=_parse_finite_float,
        )
    except RecursionError as error:
        raise ValueError("The value nests too deeply.") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (level := [child for parent in level for child in children(parent)]):
            return value
    raise ValueError("The value nests too deeply.")


def _require_unique_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object has a key twice.")
    return members


def _parse_finite_float(text: str) -> float:
    if not math.isfinite(number := float(text)):
        raise ValueError("A number is not finite.")
    return number


def children(value: Any) -> list[Any]:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that integers keep full precision."""
    # Lone surrogates are the only code points that UTF-8 cannot encode, so they are escaped.
    return _serialize(value).encode(errors="backslashreplace").decode()


def _serialize(value: Any) -> str:
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        keys = sorted(value, key=None if "".join(value).isascii() else _utf16_sort_key)
        members = [f"{encode_basestring(key)}:{_serialize(value[key])}" for key in keys]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize, value)) + "]"
    return _format_float(value) if isinstance(value, float) else json.dumps(value)


def _utf16_sort_key(key: str) -> bytes:
    return key.encode("utf-16-be", "surrogatepass")


def _format_float(number: float) -> str:
    if number == 0:
        return "0"
    return format(
        Decimal(repr(number)).normalize(), "f" if 1e-6 <= abs(number) < 1e21 else "e"
    )


def reference(value: Any) -> str | None:
    """Return the call id if `value` is a `{"$result": id}` reference to a call's result."""
    call_id = (
        value.get("$result") if isinstance(value, dict) and len(value) == 1 else None
    )
    return call_id if isinstance(call_id, str) else None


def may_contain_reference(text: str) -> bool:
    """Check JSON text for the literal or escaped dollar sign that a `reference` key requires."""
    return "$" in text or "\\u0024" in text


def _all_unique(values: list[Any]) -> bool:
    return len(set(map(canonical, values))) == len(values)


def require_supported(schema: Mapping | bool) -> None:
    """Raise `ValueError` if a schema uses a keyword that `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported JSON Schema keywords: {', '.join(sorted(unknown))}"
        )
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        require_supported(subschema)


def find_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation.

    A reference is valid wherever a value is allowed.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or reference(value) is not None:
        return
    types = schema.get("type", _TYPE_CHECKS)
    if not any(
        _TYPE_CHECKS[name](value)
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
        return
    for keyword, (applies_to, validator) in _KEYWORD_VALIDATORS.items():
        applies = keyword in schema and (
            applies_to is None or _TYPE_CHECKS[applies_to](value)
        )
        if applies and not validator(value, schema[keyword]):
            yield f"{path}: {keyword}"
    if "anyOf" in schema and all(
        any(find_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for name in schema.get("required", ()):
            if name not in value:
                yield f"{path}.{name}: required"
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name in sorted(value):
            escaped_name = canonical(name)[1:-1]
            yield from find_violations(
                value[name], properties.get(name, additional), f"{path}.{escaped_name}"
            )
