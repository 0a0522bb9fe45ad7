"""Normalization and strict parsing of JSON text. Each function takes and returns SQL expressions.

When reading a field as a string, Spark's JSON parser coerces any value: it rewrites ``1.50`` as
``1.5``, and ``true`` is indistinguishable from ``"true"``. So every string and number is first
*marked*, that is, converted to a string prefixed with ``=``. After parsing, a value's first
character identifies its kind, and numbers keep their original representation.
"""

from nightloom.functions.sql import string

_SCALAR_MARKER = "="

# All repetition is possessive, so matching takes linear time and constant stack space on any line.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Quotes are escaped inside a JSON string, so text that merely looks like a wrapper never matches.
_WRAPPER = r'\{(?<!\A.) "\$%s" : (%s) \}'.replace(" ", r"[ \t\r\n]*+")
_OBJECT_ID = _WRAPPER % ("oid", f'"{_STRING_BODY}"')
_LONG_NUMBER = _WRAPPER % ("numberLong", r'"-?[0-9]++(?:\.[0-9]++)?"')
_LONG_DIGITS = _WRAPPER % (
    "numberLong",
    r'"(-?)(?:0(?=[0-9]))*+([0-9]++(?:\.[0-9]++)?)"',
)

# Each match resumes where the last one ended, and skips punctuation and object keys to reach the next value.
_NEXT_SCALAR = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}"\s*+:)*+)(?:"({_STRING_BODY})"|({_NUMBER}))(?=\s*+[,\]}}])'

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault'"
_END_SENTINEL = "end of line 8c1f6e0b47d94a35"


def unwrap_object_ids(text: str) -> str:
    """Replace every value like ``{"$oid": "ab12"}`` with ``"ab12"``."""
    return f"if(contains({text}, '$oid'), regexp_replace({text}, {string(_OBJECT_ID)}, '$1'), {text})"


def unwrap_longs(text: str) -> str:
    """Replace every value like ``{"$numberLong": "12"}`` with the number ``12``."""
    return f"if(contains({text}, '$numberLong'), regexp_replace({text}, {string(_LONG_DIGITS)}, '$2$3'), {text})"


def mark_scalars(text: str) -> str:
    """Unwrap ``$oid`` and ``$numberLong`` values, then prefix every string and number with the scalar marker."""
    wrapper_pattern = string(f"{_OBJECT_ID}|{_LONG_NUMBER}")
    has_wrapper = f"contains({text}, '$oid') OR contains({text}, '$numberLong')"
    unwrapped = (
        f"if({has_wrapper}, regexp_replace({text}, {wrapper_pattern}, '$1$2'), {text})"
    )
    return f"""regexp_replace({unwrapped}, {string(_NEXT_SCALAR)}, '$1"{_SCALAR_MARKER}$2$3"')"""


def is_marked(value: str) -> str:
    """Check whether a parsed value has the scalar marker, meaning it was a string or a number."""
    return f"startswith({value}, '{_SCALAR_MARKER}')"


def is_object(value: str) -> str:
    """Check whether a parsed value is a JSON object."""
    return f"startswith({value}, '{{')"


def marked_text(value: str) -> str:
    """Strip the leading marker. For an unmarked value the result is meaningless, but never a valid number or date."""
    return f"substring({value}, 2)"


def strip_markers(value: str) -> str:
    """Remove all scalar markers from a parsed value, including nested ones."""
    nested_marker_pattern = string(rf'([:,\[]"){_SCALAR_MARKER}')
    return f"if({is_marked(value)}, {marked_text(value)}, regexp_replace({value}, {nested_marker_pattern}, '$1'))"


def parse_as(text: str, sql_type: str) -> str:
    """Parse JSON into a struct of ``value`` and ``fault``, the corrupt record field, which is null on success."""
    wrapped_json = f"""concat('{{"value":', {text}, '}}')"""
    return f"from_json({wrapped_json}, {string(f'value {sql_type}, fault STRING')}, map({_STRICT_JSON_OPTIONS}))"


def parse_object(text: str) -> str:
    """Parse exactly one JSON object into a map of strings. Return null for any other input.

    Spark's parser stops after the first value and would accept trailing content, so the text is parsed
    as the first element of an array and must be followed directly by a sentinel element.
    """
    pair = parse_as(
        f"""concat('[', {text}, ',{{"{_END_SENTINEL}":""}}]')""",
        "ARRAY<MAP<STRING, STRING>>",
    )
    is_fully_parsed = (
        f"_pair.fault IS NULL AND get(_pair.value, 1)['{_END_SENTINEL}'] IS NOT NULL"
    )
    return f"transform(array({pair}), _pair -> if({is_fully_parsed}, get(_pair.value, 0), NULL))[0]"


def members(value: str) -> str:
    """Return a parsed value's members as a map in source order, or null if it is not an object."""
    return f"from_json(if({is_object(value)}, {value}, NULL), 'MAP<STRING, STRING>')"


def items(value: str) -> str:
    """Return a parsed value's elements, or null if it is not an array."""
    return f"from_json(if(startswith({value}, '['), {value}, NULL), 'ARRAY<STRING>')"
