"""Strict decoding and splitting of CSV text, as SQL expressions that never raise.

Spark's built-in ``decode`` fails the job on an invalid byte, and ``from_csv`` reads an unclosed quote as a long field.
"""

from nightloom.functions.sql import string

ENCODINGS = ("utf-8", "utf-16", "iso-8859-1")

# All quantifiers are possessive, so matching takes linear time and constant stack space on any file.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+)?+'
# Each match resumes where the last one ended. A malformed record consumes the remaining input and yields ''.
_NEXT_RECORD = rf"(?s)\G[\r\n]*+(?=.)(?:({_CELL}(?:,{_CELL})*+)(?![^\r\n])|.++)"

# Match a byte order mark followed by complete code units with paired surrogates, treating each byte as a character.
_LITTLE_ENDIAN = r"\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
_BIG_ENDIAN = r"\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
_UTF_16 = rf"(?s)\A(?:{_LITTLE_ENDIAN}|{_BIG_ENDIAN}|)\z"


def decode_bytes(content: str, encoding: str) -> str:
    """Decode bytes and strip the byte order mark. Return null if they are invalid for the encoding."""
    latin1_text = f"decode({content}, 'ISO-8859-1')"
    if encoding == "utf-16":
        return f"if({latin1_text} RLIKE {string(_UTF_16)}, decode({content}, 'UTF-16'), NULL)"
    if encoding == "utf-8":
        return f"try_validate_utf8(string(if(startswith({content}, X'EFBBBF'), substring({content}, 4), {content})))"
    return latin1_text


def records(text: str) -> str:
    """Split CSV text into records, skipping blank lines. A line break inside quotes does not end a record."""
    return f"regexp_extract_all({text}, {string(_NEXT_RECORD)}, 1)"


def is_fully_parsed(parsed_records: str) -> str:
    """Check whether :func:`records` parsed its entire input."""
    return f"({parsed_records} IS NOT NULL AND try_element_at({parsed_records}, -1) IS DISTINCT FROM '')"


def cells(record: str) -> str:
    """Split a CSV record into unquoted cell values."""
    raw_cells = f"regexp_extract_all({record} || ',', {string(f'({_CELL}),')}, 1)"
    unquoted = """if(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""if(contains({record}, '"'), transform({raw_cells}, cell -> {unquoted}), split({record}, ','))"""
