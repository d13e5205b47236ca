"""Extract tables, menus and individual elements from HTML using Spark's regular expressions.

Parsing runs entirely in the JVM. The patterns expect closed rows and cells and no nested tables.
They accept mixed-case tag names, unquoted attributes and unclosed tags such as ``<br>``, on which
Spark's ``xpath`` fails. Arguments named ``page`` are columns cleaned by ``strip_hidden_markup``.

Groups use possessive quantifiers (``*+``) so that Java iterates instead of recursing, which avoids
stack overflows on long pages. Patterns only tokenise the markup at tags; ``aggregate`` tracks
nesting to any depth.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from chaintape.functions.expressions import sql_let, sql_string_literal
from chaintape.functions.page_text import ANY_TAG, TAG_SUFFIX, html_to_text

# Void elements and elements with optional end tags do not count towards nesting depth.
_NON_NESTING_TAGS = "area|base|br|col|dd|dt|embed|hr|img|input|li|link|meta|option|p|source|td|th|tr|track|wbr"

_HIDDEN_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z))"
)

_ATTRIBUTE_VALUE = r"""(?:\s*=\s*["']?)?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
_SELF_CLOSING_TAG = sql_string_literal(f"^{ANY_TAG}(?<=/>)")
_NAME = "[a-zA-Z][a-zA-Z0-9:_-]*+"
_TAG_NAME = sql_string_literal(f"^<?({_NAME})")


def strip_hidden_markup(html: str) -> Column:
    """Remove comments, scripts and styles, and escape any "<" inside a tag."""
    visible_html = (
        f"regexp_replace({html}, {sql_string_literal(_HIDDEN_MARKUP_PATTERN)}, '')"
    )
    quoted_lt_pattern = sql_string_literal(r"""=\s*+(?:"[^"<]*+|'[^'<]*+)<""")
    tokens = f"regexp_extract_all(shown, {sql_string_literal(f'[^<]+|{ANY_TAG}|<')}, 0)"
    escape_lambda = "part -> left(part, 1) || replace(substr(part, 2), '<', '&lt;')"
    escaped_html = f"array_join(transform({tokens}, {escape_lambda}), '')"
    return expr(
        sql_let(
            "shown",
            visible_html,
            f"if(shown RLIKE {quoted_lt_pattern}, {escaped_html}, shown)",
        )
    )


def tables(page: str) -> Column:
    """Extract each table's ``th`` text and per-row ``td`` text, in document order."""
    return _map_tables(
        page, "rows", f"transform({_data_rows('t')}, r -> {_texts('r', 'td')})"
    )


def extract_table_shapes(page: str) -> Column:
    """Extract each table's headers and ``row_count``, skipping the cell cleanup of ``tables``."""
    return _map_tables(page, "row_count", f"size({_data_rows('t')})")


def extract_menu_options(page: str, element_id: str) -> Column:
    """Extract ``url_value`` and ``label`` of each labelled option in an element's first menu."""
    menu_html = _inner_html(
        _first_anchor_match(page, element_id, _seek_descendant("select"))
    )
    option_pattern = sql_string_literal(
        rf"(?is)<option{TAG_SUFFIX}.*?(?=</?option[\s/>]|\z)"
    )
    value_pattern = sql_string_literal(
        f"(?i)^<option{_attribute_prefix_pattern('value')}{_ATTRIBUTE_VALUE}"
    )
    option_value = f"get(regexp_extract_all(option, {value_pattern}), 0)"
    return expr(f"""filter(
            transform(
                regexp_extract_all({menu_html}, {option_pattern}, 0),
                option -> named_struct('url_value', {option_value}, 'label', {html_to_text("option")})),
            option -> option.label != '')""")


def has_row_after_menu(page: str, element_id: str) -> Column:
    """Check whether the first ``section`` after an element's menu contains a data row."""
    html_from_menu = _first_anchor_match(page, element_id, _seek_descendant("select"))
    section_cell_pattern = (
        r"(?is)^(?>.*?<section[\s/>])(?:[^<]+|<(?!/section[\s>]|td[\s/>]))*+<td"
    )
    return expr(
        f"({html_from_menu} RLIKE {sql_string_literal(section_cell_pattern)}) IS TRUE"
    )


def extract_descendant_text(page: str, element_id: str, tag: str) -> Column:
    """Extract the text of an element's first ``tag`` descendant, or null if there is none."""
    return _element_text(page, element_id, _seek_descendant(tag))


def extract_text_at_path(
    page: str, element_id: str, path: Sequence[tuple[str, int | None]]
) -> Column:
    """Extract the text at a child path relative to an element, or null if nothing matches.

    Each step is a tag and its 1-based position among siblings with that tag; ``None`` matches any.
    """
    return _element_text(page, element_id, _seek_path(_inner_html("anchor"), path))


def _element_text(page: str, element_id: str, selector_sql: str) -> Column:
    content = _inner_html(_first_anchor_match(page, element_id, selector_sql))
    return expr(sql_let("content", content, html_to_text("content")))


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex that matches from the end of a tag name through the given attribute name."""
    other_attribute = (
        rf"""\s*+(?!{name}[\s=>])[^\s=>]++(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?+"""
    )
    return rf"(?:{other_attribute})*+\s*{name}(?=[\s=>])"


def _first_anchor_match(page: str, element_id: str, selector_sql: str) -> str:
    """Build SQL for the first non-null result of ``selector_sql``.

    The selector is evaluated for each ``anchor``: the page suffix starting at an element with the
    given id. Only tags containing the literal id are checked, which is much faster than matching
    every tag.
    """
    id_pattern = f"(?-i:{re.escape(element_id)})"
    id_literal = sql_string_literal(element_id)
    value_pattern = rf"""\s*=\s*(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}[\s>])"""
    anchor_pattern = sql_string_literal(
        rf"(?i)^<[a-z][^\s/>]*+\s{_attribute_prefix_pattern('id')}{value_pattern}"
    )
    tag_prefix = (
        f"substring_index(array_join(slice(pieces, 1, n), {id_literal}), '<', -1)"
    )
    remaining_html = (
        f"array_join(slice(pieces, n + 1, array_size(pieces)), {id_literal})"
    )
    candidate_match = sql_let(
        "anchor",
        f"concat('<', {tag_prefix}, {id_literal}, {remaining_html})",
        f"if(anchor RLIKE {anchor_pattern}, {selector_sql}, NULL)",
    )
    first_match = f"""aggregate(
        sequence(1, array_size(pieces)),
        CAST(NULL AS STRING),
        (found, n) -> if(found IS NULL AND n < array_size(pieces), {candidate_match}, found))"""
    return sql_let(
        "pieces",
        f"split({page}, {sql_string_literal(re.escape(element_id))})",
        first_match,
    )


def _seek_descendant(tag: str) -> str:
    """Build SQL for the suffix of ``anchor`` starting at its first ``tag`` descendant, or null."""
    split_parts = f"split(anchor, {sql_string_literal(rf'<(?i)(?={tag}[\s/>])')}, 2)"
    is_anchor_open = _scan_element("halves[0]", "scan.depth > 0")
    return sql_let(
        "halves", split_parts, f"if({is_anchor_open}, '<' || get(halves, 1), NULL)"
    )


def _split_on_tag(markup: str, name_pattern_sql: str) -> str:
    """Build SQL for the segment after the "<" of each start or end tag with a matching name."""
    pattern = f"concat('<(?i)(?=/?', {name_pattern_sql}, {sql_string_literal(f'{TAG_SUFFIX}(?<!/>))')})"
    return f"filter(split({markup}, {pattern}), (run, place) -> place > 0)"


def _scan_element(markup: str, result_sql: str) -> str:
    """Build SQL that scans the leading element of ``markup``, then evaluates ``result_sql``.

    ``scan.length`` counts the segments in ``runs`` before the element's end tag, and
    ``scan.depth`` is 0 if that end tag was found.
    """
    next_depth = "scan.depth + if(run LIKE '/%', -1, 1)"
    scan_sql = f"""aggregate(
        slice(runs, 2, array_size(runs)),
        named_struct('depth', if({markup} RLIKE {_SELF_CLOSING_TAG}, 0, 1), 'length', 1),
        (scan, run) -> if(
            scan.depth = 0,
            scan,
            named_struct('depth', {next_depth}, 'length', scan.length + least({next_depth}, 1))),
        scan -> {result_sql})"""
    return sql_let(
        "runs",
        _split_on_tag(markup, f"regexp_extract({markup}, {_TAG_NAME})"),
        scan_sql,
    )


def _inner_html(markup: str) -> str:
    """Build SQL for the inner HTML of the leading element, up to its matching end tag."""
    before_end_tag = _scan_element(
        "markup", "'<' || array_join(slice(runs, 1, scan.length), '<')"
    )
    content = (
        f"regexp_replace({before_end_tag}, {sql_string_literal(f'^{ANY_TAG}')}, '')"
    )
    return sql_let(
        "markup", markup, f"if(markup RLIKE {_SELF_CLOSING_TAG}, '', {content})"
    )


def _seek_path(markup: str, path: Sequence[tuple[str, int | None]]) -> str:
    """Build SQL for the suffix of ``markup`` starting at the first match of ``path``, or null.

    ``seen`` is a stack with one counter for the root and one for each open element on the path.
    Each counts the children visited so far that match the next step's tag.
    """
    nesting_tag_pattern = sql_string_literal(
        rf"(?!(?:{_NON_NESTING_TAGS})[\s/>]){_NAME}"
    )
    tags = ", ".join(sql_string_literal(tag) for tag, _ in path)
    positions = ", ".join(str(position or 0) for _, position in path)
    sibling_position = "element_at(walk.seen, -1) + 1"
    child_counter = f"if(get(array({positions}), walk.depth) IN (0, {sibling_position}), array(0), array())"
    next_counters = f"""CASE
        WHEN run LIKE '/%' THEN slice(walk.seen, 1, greatest(walk.depth, 1))
        WHEN size(walk.seen) = walk.depth + 1
            AND lower(regexp_extract(run, {_TAG_NAME})) = get(array({tags}), walk.depth)
        THEN concat(slice(walk.seen, 1, walk.depth), array({sibling_position}), {child_counter})
        ELSE walk.seen END"""
    next_depth = "greatest(walk.depth + if(run LIKE '/%', -1, 1), 0)"
    is_path_matched = f"size(walk.seen) > {len(path)}"
    remaining_html = "'<' || array_join(slice(steps, walk.place, size(steps)), '<')"
    first_match = f"""aggregate(
        steps,
        named_struct('depth', 0, 'seen', array(0), 'place', 0),
        (walk, run) -> if(
            {is_path_matched},
            walk,
            named_struct('depth', {next_depth}, 'seen', {next_counters}, 'place', walk.place + 1)),
        walk -> if({is_path_matched}, {remaining_html}, NULL))"""
    return sql_let("steps", _split_on_tag(markup, nesting_tag_pattern), first_match)


def _inner_html_by_tag(markup: str, tag: str) -> str:
    """Build SQL for the inner HTML of every ``tag`` element."""
    pattern = rf"(?i)<{tag}{TAG_SUFFIX}((?:[^<]+|<(?!/{tag}\s*>))*+)</"
    return f"regexp_extract_all({markup}, {sql_string_literal(pattern)})"


def _map_tables(page: str, field_name: str, field_sql: str) -> Column:
    table_struct = (
        f"named_struct('headers', {_texts('t', 'th')}, '{field_name}', {field_sql})"
    )
    return expr(f"transform({_inner_html_by_tag(page, 'table')}, t -> {table_struct})")


def _data_rows(table: str) -> str:
    cell_pattern = sql_string_literal(r"(?i)<td[\s/>]")
    return f"filter({_inner_html_by_tag(table, 'tr')}, r -> r RLIKE {cell_pattern})"


def _texts(markup: str, tag: str) -> str:
    return (
        f"transform({_inner_html_by_tag(markup, tag)}, cell -> {html_to_text('cell')})"
    )
