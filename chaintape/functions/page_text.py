"""Convert HTML to plain text with SQL expressions that can be used inside a lambda.

Character references are decoded according to HTML5, matching Python's ``html.unescape``.
"""

import html
from html.entities import html5

from chaintape.functions.expressions import sql_let, sql_string_literal

# Matches from the end of a tag name through the closing ">". Quoted attributes may contain ">".
TAG_SUFFIX = r"""(?=[\s/>])(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+>"""

ANY_TAG = rf"</?[a-zA-Z][^\s/>]*+{TAG_SUFFIX}"

# Leading and trailing Unicode whitespace, including non-breaking spaces.
_WHITESPACE = r"\p{IsWhite_Space}"
_TRIM_PATTERN = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"

# Query planning is much faster with a single lookup string than with a map. The string is searched
# from the end, so the entities for the most common characters come last.
_NAMED_ENTITIES = "".join(
    f" {name}={html5[name]}" for name in sorted(html5, key=html5.get, reverse=True)
)
# Legacy entity names need no semicolon. The longest match takes precedence.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
_ENTITY_PATTERNS = [
    r"^&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+;)",
    f"^&({_LEGACY_ENTITY_NAMES})",
]
# Numeric references from 128 to 159 map to Windows-1252 characters.
_WINDOWS_1252 = "".join(html.unescape(f"&#{code};") for code in range(128, 160))


def html_to_text(markup: str) -> str:
    """Build SQL that strips tags, decodes entities and then trims, skipping unnecessary steps."""
    without_tags = f"regexp_replace({markup}, {sql_string_literal(ANY_TAG)}, '')"
    plain_text = f"""CASE WHEN contains({markup}, '&') THEN {_decode_entities(without_tags)}
                     WHEN contains({markup}, '<') THEN {without_tags}
                     ELSE {markup} END"""
    return f"regexp_replace({plain_text}, {sql_string_literal(_TRIM_PATTERN)}, '')"


def _decode_entities(text: str) -> str:
    """Split before each "&" and decode each leading entity once, so "&amp;lt;" becomes "&lt;"."""
    entity_names = ", ".join(
        f"regexp_extract(part, {sql_string_literal(pattern)})"
        for pattern in _ENTITY_PATTERNS
    )
    lookup_suffix = f"substring_index({sql_string_literal(_NAMED_ENTITIES)}, concat(' ', name, '='), -1)"
    named_character = sql_let(
        "found", f"substring_index({lookup_suffix}, ' ', 1)", "nullif(found, '')"
    )
    character = (
        f"if(name LIKE '#%', {_decode_numeric_entity('name')}, {named_character})"
    )
    candidate = f"if(name = '', NULL, {character} || substr(part, length(name) + 2))"
    candidates = f"transform(array({entity_names}), name -> {candidate})"
    decoded_part = f"coalesce(get(array_compact({candidates}), 0), part)"
    return f"array_join(transform(split({text}, '(?=&)'), part -> {decoded_part}), '')"


def _decode_numeric_entity(entity: str) -> str:
    """Decode a reference like "#44;" or "#x2C", dropping control characters and noncharacters."""
    digits = f"regexp_extract({entity}, '0*([0-9a-fA-F]{{1,8}})')"
    code_point = f"CAST(conv({digits}, if({entity} ILIKE '#x%', 16, 10), 10) AS BIGINT)"
    character = f"""CASE
        WHEN code = 0 OR code > {0x10FFFF} OR code BETWEEN {0xD800} AND {0xDFFF}
            THEN '\N{REPLACEMENT CHARACTER}'
        WHEN code BETWEEN 128 AND 159
            THEN substr({sql_string_literal(_WINDOWS_1252)}, CAST(code AS INT) - 127, 1)
        WHEN code < 32 AND code NOT IN (9, 10, 12, 13) OR code = 127
            OR code BETWEEN {0xFDD0} AND {0xFDEF} OR code % {0x10000} >= {0xFFFE} THEN ''
        ELSE decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32') END"""
    return sql_let("code", code_point, character)
