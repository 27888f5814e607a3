"""HTML5 character escapes, decoded without leaving the JVM."""

import json
from collections.abc import Iterable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names are searched in order, and the common ones are short.
_ENTITY_NAMES = sorted(html5, key=len)
# Some old names also count without their semicolon; the longest one that fits is taken.
_UNTERMINATED_ENTITY_NAMES = [
    name for name in reversed(_ENTITY_NAMES) if not name.endswith(";")
]
# HTML5 reads the codes 128 to 159 as Windows-1252 where that code page defines them.
_WINDOWS_1252 = [
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
]
_CONTROL_OR_NONCHARACTER = r"[\x01-\x08\x0B\x0E-\x1F\x7F\p{IsNoncharacter_Code_Point}]"


def unescape_html(text: Column) -> Column:
    """Decode named, decimal and hexadecimal escapes once; unknown names stay as written."""
    by_name = _named_entity_sql()
    attempts = [
        _decode_piece_sql("[A-Za-z0-9]+;", by_name),
        _decode_piece_sql("#(?:[0-9]+|[xX][0-9a-fA-F]+);?", _numeric_entity_sql()),
        _decode_piece_sql("|".join(_UNTERMINATED_ENTITY_NAMES), by_name),
    ]
    decode = F.expr(f"piece -> coalesce({', '.join(attempts)}, piece)")
    pieces = F.call_function("transform", F.split(text, "(?=&)"), decode)
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def _decode_piece_sql(pattern: str, character: str) -> str:
    """SQL for ``piece`` with its leading ``escape`` replaced; null if it starts with none."""
    spliced = f"if(escape = '', NULL, {character} || substr(piece, length(escape) + 2))"
    return _let_sql("escape", f"regexp_extract(piece, '^&({pattern})', 1)", spliced)


def _named_entity_sql() -> str:
    characters = _array_literal_sql(html5[name] for name in _ENTITY_NAMES)
    return f"get({characters}, int(array_position({_array_literal_sql(_ENTITY_NAMES)}, escape)) - 1)"


def _numeric_entity_sql() -> str:
    digits = "'0' || regexp_replace(escape, '^#[xX]?0*|;', '')"
    base = "if(escape ILIKE '#x%', 16, 10)"
    character = f"""CASE
        WHEN code BETWEEN 128 AND 159 THEN get({_array_literal_sql(_WINDOWS_1252)}, code - 128)
        WHEN code BETWEEN 1 AND {0x10FFFF} AND code NOT BETWEEN {0xD800} AND {0xDFFF}
            THEN regexp_replace(
                decode(unhex(format_string('0000FEFF%08X', code)), 'UTF-32'),
                r'{_CONTROL_OR_NONCHARACTER}', '')
        ELSE '\N{REPLACEMENT CHARACTER}' END"""
    return _let_sql(
        "code",
        f"if(length({digits}) > 8, 0, int(conv({digits}, {base}, 10)))",
        character,
    )


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _array_literal_sql(texts: Iterable[str]) -> str:
    """SQL for one constant array, which parses far faster than thousands of literals."""
    quoted = json.dumps(list(texts)).replace("\\", "\\\\").replace("'", "\\'")
    return f"from_json('{quoted}', 'array<string>')"
