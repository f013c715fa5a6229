"""Strict parsing of JSON request bodies.

``from_json`` with a table's schema cannot distinguish a missing field from an explicit null, coerces mismatched
types and accepts malformed documents. The sync rules need to detect all three, so each object is parsed into a
struct with two fields: ``text`` holds each value as a string and ``json`` holds it as a variant, which preserves
its JSON type. The functions below build SQL expressions over that struct.
"""

from collections.abc import Collection

from rollbook.functions.dates import (
    ISO_DATE_PATTERN,
    ISO_TIME_PATTERN,
    cast_if_matching,
)
from rollbook.functions.sql import let

# Accepted formats for each column type, whether the value is sent as a JSON number or a string.
TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r" *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *",
    "date": ISO_DATE_PATTERN,
    "timestamp_ntz": f"{ISO_DATE_PATTERN}[T ]{ISO_TIME_PATTERN}",
}
COLUMN_TYPES = ("string", "binary", *TYPE_PATTERNS)


def parse_json_strict(body: str, data_type: str) -> str:
    """Build SQL that parses ``body`` as ``data_type``, yielding null unless it is exactly one JSON value of that type.

    Spark stops parsing after the first value. To detect trailing content, the body is wrapped in an array with its
    own hash appended as a sentinel that the body cannot forge.
    """
    wrapped = f"try_parse_json(concat('[', {body}, ',', xxhash64({body}), ']'))"
    is_valid = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({body}) AND variant_get(pair, '$[2]') IS NULL"
    return let(
        "pair",
        wrapped,
        f"IF({is_valid}, try_variant_get(pair, '$[0]', '{data_type}'), NULL)",
    )


def _struct_type_ddl(value_type: str, fields: Collection[str] | None) -> str:
    if fields is None:
        return f"map<string,{value_type}>"
    return f"struct<{','.join(f'{name}:{value_type}' for name in fields)}>"


def _json_object_struct(fields: Collection[str] | None) -> str:
    # The string map retains duplicate keys. Deduplicate it to match the variant map, where the last value wins.
    last_value = "element_at(map_values(text), -int(array_position(reverse(map_keys(text)), member)))"
    deduplicated = f"IF(size(text) = size(json), text, transform_values(json, (member, value) -> {last_value}))"
    return f"named_struct('text', {deduplicated if fields is None else 'text'}, 'json', json)"


def parse_json_object(body: str) -> str:
    """Build SQL that parses ``body`` as a JSON object, yielding null for any other input."""
    object_struct = let(
        "text",
        f"from_json({body}, '{_struct_type_ddl('string', None)}')",
        _json_object_struct(None),
    )
    return let(
        "json",
        parse_json_strict(body, _struct_type_ddl("variant", None)),
        f"IF(json IS NULL, NULL, {object_struct})",
    )


def parse_json_object_array(body: str, fields: Collection[str] | None = None) -> str:
    """Build SQL that parses ``body`` as an array containing only JSON objects, yielding null for any other input.

    Specifying ``fields`` is about twice as fast as parsing every field.
    """
    text_values = f"from_json({body}, 'array<{_struct_type_ddl('string', fields)}>')"
    objects = f"zip_with(variants, {text_values}, (json, text) -> {_json_object_struct(fields)})"
    variants = parse_json_strict(body, f"array<{_struct_type_ddl('variant', fields)}>")
    return let(
        "variants",
        variants,
        f"IF(forall(variants, json -> json IS NOT NULL), {objects}, NULL)",
    )


class JsonField:
    """SQL expressions for one field of a parsed JSON object. Both arguments are SQL expressions."""

    def __init__(self, record: str, name: str):
        self.text = f"{record}.text[{name}]"
        self.is_absent = f"{record}.json[{name}] IS NULL"
        self.is_string = f"schema_of_variant({record}.json[{name}]) = 'STRING'"

    def typed(self, data_type: str) -> str:
        """Build SQL that casts the value to ``data_type``, yielding null if it is missing, null or invalid."""
        if data_type == "string":
            return rf"IF({self.is_string} OR {self.text} RLIKE r'\A-?\d+\z', {self.text}, NULL)"
        if data_type == "binary":
            return f"IF({self.is_string}, CAST({self.text} AS binary), NULL)"
        return cast_if_matching(self.text, TYPE_PATTERNS[data_type], data_type)

    def misfits(self, type_expr: str) -> str:
        """Build a SQL predicate that matches non-null values that are invalid for the per-row type ``type_expr``."""
        cases = " ".join(
            f"WHEN '{name}' THEN {self.typed(name)} IS NULL" for name in COLUMN_TYPES
        )
        return f"({self.text} IS NOT NULL AND CASE {type_expr} {cases} END)"
