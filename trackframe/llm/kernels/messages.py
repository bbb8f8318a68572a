"""Parse, order and validate the tool calls and results of a chat turn, and serialise them as canonical JSON."""

import operator
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa

from trackframe.llm.kernels.json_values import JsonReader, canonical

MENTION_TYPE = pa.struct(
    {"kind": pa.string(), "call_id": pa.string(), "slot": pa.int32()}
)
MESSAGE_TYPE = pa.struct(
    {
        "message": pa.string(),
        "problems": pa.list_(pa.string()),
        "mentions": pa.list_(MENTION_TYPE),
    }
)

RESULT_REF_KEY = "$result"

# The supported subset of JSON Schema: types, type-specific constraints, and other recognised keywords.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_KEYWORDS = {
    *_LIMITS,
    "type",
    "enum",
    "const",
    "anyOf",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses a keyword that :func:`iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation. A result reference is a placeholder for any value."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[type_name]
        for type_name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path} type"
    for keyword, (type_name, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    for keyword, allowed_values in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in map(canonical, allowed_values):
            yield f"{path} {keyword}"
    if "anyOf" in schema and all(
        any(iter_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    if isinstance(value, dict):
        for name, item in value.items():
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(item, property_schema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


class TurnParser:
    """Splits chat turns into messages: one per tool result, and one per topological layer of tool calls.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments.
    """

    def __init__(self, tool_schemas: Mapping[str, Mapping]) -> None:
        self._tools = tool_schemas
        self._json = JsonReader()

    def messages(self, role: str | None, text: str) -> list[tuple]:
        """Return a ``MESSAGE_TYPE`` row per message, with its canonical JSON and the errors detectable within the turn.

        Each row has a ``MENTION_TYPE`` entry for every call id that the message issues, responds to or depends on.
        """
        return [
            (
                canonical(message),
                [*parse_errors, *self._faults(message)],
                list(_iter_mentions(message)),
            )
            for message, parse_errors in self._split(role, text)
        ]

    def _split(self, role: str | None, text: str) -> Iterator[tuple[dict, list[str]]]:
        if role == "assistant":
            content, calls = self._tagged(text, "tool_call", ("id", "name"))
            calls = [
                {"id": call["id"], "type": "function", "function": self._function(call)}
                for call in calls
            ]
            errors = ["malformed_call"] if "<tool_call>" in content else []
            for layer in _build_topological_layers(calls) or [[]]:
                yield {"role": role, "content": content} | (
                    {"tool_calls": layer} if layer else {}
                ), errors
                content, errors = "", []
        elif role == "tool":
            unparsed, results = self._tagged(text, "tool_response", ("id",))
            for result in results:
                yield {
                    "role": role,
                    "tool_call_id": result["id"],
                    "content": result.get("content"),
                }, []
            if unparsed or not results:
                yield {"role": role, "content": unparsed}, ["malformed_result"]
        else:
            yield {"role": role, "content": text}, (
                [] if role in ("system", "user") else ["unknown_role"]
            )

    def _faults(self, message: dict) -> Iterator[str]:
        for call in message.get("tool_calls", ()):
            if (name := call["function"]["name"]) in self._tools:
                violations = iter_violations(
                    call["function"]["arguments"], self._tools[name]
                )
                yield from (
                    f"invalid_arguments: {call['id']} {violation}"
                    for violation in violations
                )
            else:
                yield f"unknown_tool: {call['id']}"

    def _tagged(
        self, text: str, tag: str, required_keys: tuple[str, ...]
    ) -> tuple[str, list[dict]]:
        """Return the remaining text and the tagged JSON objects that have string values for all ``required_keys``.

        The JSON parser finds the end of each object, so its strings may contain tags. Malformed objects are left in
        the text.
        """
        open_tag = f"<{tag}>"
        close_tag = f"</{tag}>"
        text_parts = []
        objects = []
        consumed = 0
        pos = 0
        while (start := text.find(open_tag, pos)) >= 0:
            pos = start + len(open_tag)
            with suppress(ValueError):
                value, end = self._json.read(text, pos)
                is_valid = isinstance(value, dict) and all(
                    isinstance(value.get(key), str) for key in required_keys
                )
                if is_valid and text.startswith(close_tag, end):
                    text_parts.append(text[consumed:start])
                    objects.append(value)
                    consumed = pos = end + len(close_tag)
        return (
            "".join([*text_parts, text[consumed:]]).strip() if objects else text
        ), objects

    def _function(self, call: dict) -> dict:
        """Return the call's name and arguments, parsing arguments that some logs store as a JSON string."""
        if isinstance(arguments := call.get("arguments", {}), str):
            with suppress(ValueError):
                parsed, end = self._json.read(arguments)
                arguments = (
                    parsed
                    if isinstance(parsed, dict) and end == len(arguments)
                    else arguments
                )
        return {"name": call["name"], "arguments": arguments}


def _iter_mentions(message: dict) -> Iterator[tuple]:
    if "tool_call_id" in message:
        yield "result", message["tool_call_id"], 0
    for slot, call in enumerate(message.get("tool_calls", ())):
        yield "call", call["id"], slot
        yield from (("need", dep_id, slot) for dep_id in _iter_dependencies(call))


def _build_topological_layers(calls: list[dict]) -> list[list[dict]]:
    """Group calls into topological layers, each in its original order. Calls blocked by a cycle come last."""
    first_index = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    deps = (
        [
            first_index[dep_id]
            for dep_id in _iter_dependencies(call)
            if dep_id in first_index
        ]
        for call in calls
    )
    sorter = TopologicalSorter(dict(enumerate(deps)))
    layers = []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorter.get_ready():
        layers.append(ready)
        sorter.done(*ready)
    layers.append(set(range(len(calls))).difference(*layers))
    return [[calls[index] for index in sorted(layer)] for layer in layers if layer]


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REF_KEY), str)
    )


def _iter_dependencies(call: dict) -> Iterator[str]:
    stack = [call["function"]["arguments"]]
    while stack:
        if _is_reference(value := stack.pop()):
            yield value[RESULT_REF_KEY]
        elif isinstance(value, dict | list):
            stack.extend(value.values() if isinstance(value, dict) else value)
