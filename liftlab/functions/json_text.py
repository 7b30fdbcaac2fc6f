"""Strict JSON parsing for string columns."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'fault')"""

_OPEN = secrets.token_hex(6)
_CLOSE = secrets.token_hex(6)

# Matches a JSON string; the group captures everything after the opening quote.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?"
_SERIALIZED_DOUBLE_PATTERN = r'^"?-?(?:\d+\.\d|Infinity)'


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_document_sql(text: str, data_type: str) -> str:
    # from_json ignores trailing content and returns partial results for malformed input. Parsing
    # the text as the first of exactly two map entries detects both cases in a single pass. The
    # sentinel keys are random, so input that closes the wrapper itself cannot forge them.
    wrapped = f"""concat('{{"pair":{{"{_OPEN}":', {text}, ',"{_CLOSE}":null}}}}')"""
    parsed = f"from_json({wrapped}, 'pair map<string, {data_type}>, fault string', {_STRICT_JSON_OPTIONS})"
    is_well_formed = (
        f"read.fault IS NULL AND map_keys(read.pair) = array('{_OPEN}', '{_CLOSE}')"
    )
    return _let_sql(
        "read", parsed, f"if({is_well_formed}, map_values(read.pair)[0], NULL)"
    )


def _mark_strings_sql(text: str) -> str:
    """Prefix every JSON string with an escaped quote, so "1" and 1 stay distinct after parsing."""
    return rf"""regexp_replace({text}, r'{_STRING_PATTERN}', r'"\\"$1')"""


def parse_document(text: str, data_type: str) -> Column:
    """Parse exactly one well-formed JSON value of ``data_type``; return null for other input."""
    return F.expr(_parse_document_sql(text, data_type))


def parse_object(text: str, fields: str, verbatim: Sequence[str]) -> Column:
    """Parse exactly one well-formed JSON object into ``fields``; return null for other input.

    A float parsed into a string field is round-tripped through a double, which can change its
    digits. If a ``verbatim`` field looks affected, the object is reparsed with such numbers quoted.
    """
    key_pattern = rf'"(?:{"|".join(verbatim)})"\s*:\s*'
    quoted_text = rf"""regexp_replace({text}, r'({key_pattern})({_FLOAT_PATTERN})(?=\s*[,}}])', '$1"$2"')"""
    needs_reparse = " OR ".join(
        rf"octet_length(first.{name}) < 30 AND first.{name} RLIKE r'{_SERIALIZED_DOUBLE_PATTERN}'"
        for name in verbatim
    )
    parsed, reparsed = (
        _parse_document_sql(source, f"struct<{fields}>")
        for source in (text, quoted_text)
    )
    return F.expr(_let_sql("first", parsed, f"if({needs_reparse}, {reparsed}, first)"))


def parse_object_array(text: str, fields: str) -> Column:
    """Parse a JSON array into structs of ``fields``; non-object elements become null.

    A single non-object element fails the typed parse of the whole array, so those arrays fall
    back to element-wise parsing.
    """
    element_type = f"struct<{fields}>"
    elementwise_sql = f"""
        zip_with({_parse_document_sql(text, "array<string>")}, {_parse_document_sql(_mark_strings_sql(text), "array<string>")},
                 (element, marked) -> if(startswith(marked, '{{'),
                                         from_json(element, '{element_type}'), NULL))
    """
    return F.expr(
        f"coalesce({_parse_document_sql(text, f'array<{element_type}>')}, {elementwise_sql})"
    )


def field_types(text: str) -> Column:
    """Return the ``field_name`` and ``json_type`` of each top-level field of a JSON object.

    Returns null unless the input is exactly one object. For duplicate keys, the last value is used.
    """
    reversed_entries = f"reverse(map_entries({_parse_document_sql(_mark_strings_sql(text), 'map<string, string>')}))"
    field_types_sql = """
        transform(array_distinct(entries.key), name -> struct(
          substr(name, 2) AS field_name,
          CASE left(coalesce(entries[int(array_position(entries.key, name)) - 1].value, 'null'), 1)
            WHEN '"' THEN 'string'
            WHEN '{' THEN 'object'
            WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean'
            WHEN 'f' THEN 'boolean'
            WHEN 'n' THEN 'null'
            ELSE 'number'
          END AS json_type))
    """
    return F.expr(_let_sql("entries", reversed_entries, field_types_sql))
