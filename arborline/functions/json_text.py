"""Strict parsing and faithful serialisation of JSON string columns."""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, StructField

from arborline.functions.sql import literal, quoted
from arborline.functions.text import to_integer, to_number

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# A Unicode noncharacter, which the standard reserves for application-internal use.
_NUMBER_SENTINEL = "\ufdd0"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_AFTER_QUOTE_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:\s*+{_FLOAT_PATTERN}))*+{_STRING_PATTERN}\s*+:\s*+)({_FLOAT_PATTERN})'
# A cheap pre-check. Short, plain decimals such as 12.0 and 3.25 already round-trip unchanged.
_NON_CANONICAL_FLOAT_PATTERN = (
    r":\s*+-?+(?=\d++[.eE])(?![1-9]\d{0,6}\.(?:0|\d{0,5}[1-9])(?![\deE]))"
)
_SENTINEL_REPLACEMENT = f'$1"{_NUMBER_SENTINEL}$2"'
_SENTINEL_PATTERN = f'"{_NUMBER_SENTINEL}([^"]*)"|{_NUMBER_SENTINEL}'


def parse_json_strict(text: str, sql_type: str, keep_numbers: bool = False) -> str:
    """Parse ``text`` into a struct of ``value`` (as ``sql_type``) and ``valid`` (true only for exactly one JSON value).

    On its own, ``from_json`` ignores trailing content and continues after errors in the fields that it converts.
    The text is therefore validated first as a field outside the schema, which the parser skips without tolerating
    errors. Both passes append a sentinel field that the parser reaches only if everything before it is well-formed.

    Spark reformats a float that it reads as a string, so 0.00010 becomes 1.0E-4. ``keep_numbers`` prevents this;
    each string in the result must then be passed through :func:`restore_numbers`.
    """
    syntax_check = f"""from_json(concat('{{"value":[', {text}, '],"{_NUMBER_SENTINEL}":true}}'), '`{_NUMBER_SENTINEL}` boolean', {_STRICT_JSON_OPTIONS})"""
    tagged = f"regexp_replace({text}, {literal(_NEXT_FLOAT_PATTERN)}, {literal(_SENTINEL_REPLACEMENT)})"
    value = (
        f"IF({text} RLIKE {literal(_NON_CANONICAL_FLOAT_PATTERN)}, {tagged}, {text})"
        if keep_numbers
        else text
    )
    wrapped = f"""IF({syntax_check}.`{_NUMBER_SENTINEL}`, concat('{{"value":', {value}, ',"valid":true}}'), NULL)"""
    return f"from_json({wrapped}, {literal(f'value {sql_type}, valid boolean')}, {_STRICT_JSON_OPTIONS})"


def tag_json_strings(text: str) -> str:
    """Prefix every key and string value in JSON text with '_'.

    This lets :func:`extract_tagged_string` distinguish strings from numbers and objects when all are read as text.
    """
    return f"""regexp_replace({text}, {literal(_STRING_AFTER_QUOTE_PATTERN)}, '"_$1')"""


def extract_tagged_string(value: str) -> str:
    """Return the original string for a value tagged by :func:`tag_json_strings`, or null for other JSON types."""
    return f"IF(startswith({value}, '_'), substr({value}, 2), NULL)"


def starts_with_object(text: str) -> str:
    return rf"({text} RLIKE r'^\s*\{{')"


def restore_numbers(text: str) -> str:
    return f"IF(contains({text}, '{_NUMBER_SENTINEL}'), regexp_replace({text}, {literal(_SENTINEL_PATTERN)}, '$1'), {text})"


def deduplicate_keys(json_map: str) -> str:
    """Deduplicate the keys of a JSON object parsed as a map, keeping the last value as other JSON parsers do."""
    is_last = f"NOT array_contains(slice(map_keys({json_map}), i + 2, size({json_map})), member.key)"
    deduplicated = (
        f"map_from_entries(filter(map_entries({json_map}), (member, i) -> {is_last}))"
    )
    return f"IF(size(array_distinct(map_keys({json_map}))) < size({json_map}), {deduplicated}, {json_map})"


def variant_string(value: str) -> str:
    """Extract a string from a variant, or null if it holds any other JSON type."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def variant_boolean(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def variant_integer(value: str) -> str:
    """Extract an integer from a variant holding a JSON integer or an integer string."""
    is_integer_or_string = f"schema_of_variant({value}) IN ('BIGINT', 'STRING')"
    return f"IF({is_integer_or_string}, {to_integer(f'CAST({value} AS string)')}, NULL)"


def variant_number(value: str) -> str:
    """Extract a double from a variant holding a JSON number or a numeric string."""
    return to_number(f"CAST({value} AS string)")


def to_json_object(fields: Iterable[StructField]) -> str:
    """Serialise columns as one JSON object, keeping nulls. NaN and infinity are not valid JSON and become null."""
    struct_args = []
    for field in fields:
        value = quoted(field.name)
        if isinstance(field.dataType, DoubleType):
            value = f"IF(abs({value}) < double('inf'), {value}, NULL)"
        struct_args.append(f"{literal(field.name)}, {value}")
    return f"to_json(named_struct({', '.join(struct_args)}), map('ignoreNullFields', 'false'))"
