"""Strict parsing of untrusted JSON.

`from_json` is lenient: it accepts single quotes, ignores trailing text, continues past syntax errors and coerces
numbers to strings. These helpers prefix every string in the document and then read all leaf values as strings, which
never fails. The prefix distinguishes JSON strings from other types, so a type mismatch nulls only the affected field.
"""

import re
import secrets

from eventlens.functions.sql import Sql, let, literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
_STRING_PREFIX = "_"
# Captures a string after its opening quote. Unterminated strings also match, to avoid rescanning the input.
_JSON_STRING_PATTERN = literal(r'"((?:[^"\\]++|\\.)*+"?)')
# Randomized so that input documents cannot forge the sentinel.
_SENTINEL_KEY = f"seal{secrets.token_hex(8)}"


def parse_json_object(text: Sql, fields: str) -> Sql:
    """Parse `text` into a struct of `fields`, or null unless it is exactly one valid JSON object of matching structure.

    Declare fields as `name: type`, using `string` for every leaf. The text is parsed between two sentinels in a
    three-element array. Both are found in place only if the text is not truncated and has no trailing content.
    """
    prefixed = (
        f"""regexp_replace({text}, {_JSON_STRING_PATTERN}, '"{_STRING_PREFIX}$1')"""
    )
    sentinel = f'{{"{_SENTINEL_KEY}":true}}'
    wrapped = f"""concat('{{"sealed":[{sentinel},', {prefixed}, ',{sentinel}]}}')"""
    schema = f"sealed array<struct<{_prefix_field_names(fields)}, {_SENTINEL_KEY}: boolean>>, broken string"
    is_valid = f"parsed.broken IS NULL AND parsed.sealed.{_SENTINEL_KEY} = array(true, NULL, true)"
    document = f"cast(parsed.sealed[1] AS struct<{fields}, seal: boolean>)"
    return let(
        "parsed",
        f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if({is_valid}, {document}, NULL)",
    )


def parse_nested_object(leaf: Sql, fields: str) -> Sql:
    """Parse `leaf` into a struct of `fields`, or null if it is not a JSON object."""
    return f"if({leaf} LIKE '{{%', cast(from_json({leaf}, 'struct<{_prefix_field_names(fields)}>') AS struct<{fields}>), NULL)"


def json_string(leaf: Sql) -> Sql:
    """Return the string value of `leaf`, or null if it is not a JSON string."""
    return f"if(startswith({leaf}, '{_STRING_PREFIX}'), substr({leaf}, 2), NULL)"


def json_integer(leaf: Sql) -> Sql:
    """Cast `leaf` to bigint, or null if it is not a JSON integer that fits in 64 bits."""
    return f"try_cast({leaf} AS bigint)"


def json_number(leaf: Sql) -> Sql:
    """Cast `leaf` to double, or null if it is not a JSON number."""
    return f"try_cast({leaf} AS double)"


def _prefix_field_names(fields: str) -> str:
    """Prefix schema field names to match the JSON keys, which are prefixed like all other strings."""
    return re.sub(r"\w+:", rf"{_STRING_PREFIX}\g<0>", fields)
