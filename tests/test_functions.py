import html
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from html.entities import html5

import pytest
from pyspark.sql.functions import array, size, struct

from chaintape.functions import clock, contracts, csv_text, markup, urls
from chaintape.schemas import LOCAL_TIME, LONG, TEXT, schema
from chaintape.settings import GRID, SESSION, SITE, BucketGrid, Site, TradingSession
from tests import rows
from tests.rows import at


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression on column ``x`` maps each input to its expected value."""

    def assert_cases(expression, cases: dict, data_type=TEXT):
        inputs = [{"n": index, "x": value} for index, value in enumerate(cases)]
        df = rows.create_df(spark, schema(n=LONG, x=data_type), inputs)
        results = [row[1] for row in sorted(df.select("n", expression).collect())]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_session_has_exclusive_bounds_and_no_holiday_calendar(check):
    cases = {
        at("09:45:30"): False,
        at("09:45:30.000001"): True,
        at("16:14:59.999999"): True,
        at("16:15"): False,
        datetime(2024, 2, 19, 12): True,
        datetime(2024, 2, 17, 12): False,
    }
    check(SESSION.contains("x"), cases, LOCAL_TIME)


def test_custom_session_is_unaffected_by_dst_transition(check):
    night_session = TradingSession(time(2), time(3), (6,))
    cases = {datetime(2024, 3, 10, 2, 30): True, datetime(2024, 3, 10, 3, 30): False}
    check(night_session.contains("x"), cases, LOCAL_TIME)


def test_buckets_are_right_closed(check):
    bucket_by_time = {
        "09:45": -1,
        "09:50": 0,
        "10:00": 0,
        "10:00:00.000001": 1,
        "16:15": 25,
        "16:15:01": 26,
    }
    check(
        GRID.index("x"),
        {at(text): index for text, index in bucket_by_time.items()},
        LOCAL_TIME,
    )
    assert (GRID.size, GRID.column_names[0], GRID.column_names[-1]) == (
        26,
        "b0945",
        "b1600",
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: TradingSession(time(10), time(9)),
        lambda: BucketGrid(width=timedelta(0)),
        lambda: Site(max_tries=0),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_formatted_time_always_has_six_fractional_digits(check):
    cases = {
        at("09:05"): "09:05:00.000000",
        datetime(2024, 3, 10, 2, 30, 1, 5000): "02:30:01.005000",
    }
    check(clock.format_time_of_day("x"), cases, LOCAL_TIME)


def test_contract_terms_are_parsed_from_name_suffix(check):
    parsers = (
        contracts.root,
        contracts.option_type,
        contracts.strike,
        contracts.expiration_date,
    )
    cases = {
        "F170224C00012500": ("F", "Call", Decimal("12.5"), date(2017, 2, 24)),
        "ABCDEC170224P00010000": ("ABCDEC", "Put", Decimal(10), date(2017, 2, 24)),
        "171340P99999999": ("", "Put", Decimal("99999.999"), None),
        "F170224C00012500\n": (None,) * 4,
        "F170224c00012500": (None,) * 4,
        "junk": (None,) * 4,
    }
    check(struct(*(parse("x") for parse in parsers)), cases)


def test_url_parameters_are_not_decoded(check):
    cases = {
        "http://q.example/quote/NEW?p=NEW&x=1": "NEW",
        "http://q.example/quote?top=1&p=^A%20B#p=C": "^A%20B",
        "http://q.example/quote?p=&p=NEW": None,
        "http://q.example/lookup?p=2": None,
    }
    check(urls.extract_lookup_ticker("x"), cases)
    date_cases = {
        "u?date=1710547199": date(2024, 3, 15),
        "u?date=": None,
        "u?date=" + "9" * 25: None,
    }
    check(urls.expiration_date("x"), date_cases)


def test_parses_csv_fields(check):
    long_text = 'a"",' * 50_000
    cases = {
        ',"a,""b""", c ,"",': ["", 'a,"b"', " c ", "", ""],
        f'"{long_text}"': [long_text.replace('""', '"')],
    }
    check(csv_text.parse_fields("x"), cases)


def test_extracts_table_cell_text(check):
    cases = {
        "&nbsp; <b>1&#44;5</b><br>\r\n": "1,5",
        "&lt;b&gt; &amp;amp; &apos;&euro;&percnt;&Uuml;&mdash;": "<b> &amp; '€%Ü—",
        "&#x1F600;&#X2b;&#0000065;": "\U0001f600+A",
        "&#0;&#xD800;&#9999999;": "\ufffd" * 3,
        "AT&T; &unknown; & a < b &#;": "AT&T; &unknown; & a < b &#;",
        "inner&nbsp;space": "inner\xa0space",
        "x" + " " * 200_000 + "y": "x" + " " * 200_000 + "y",
    }
    pages = {rows.table([[cell_html]]): text for cell_html, text in cases.items()}
    check(markup.tables("x")[0]["rows"][0][0], pages)


def test_character_reference_decoding_matches_html_unescape(check):
    code_points = [
        *range(300),
        0xD7FF,
        0xDFFF,
        0xFDCF,
        0xFDD0,
        0xFDEF,
        0xFEFF,
        0xFFFE,
        0x2FFFF,
        0x110000,
    ]
    escaped_texts = [f"[&{name}x]" for name in html5]
    escaped_texts += [f"[&#{code};&#x{code:x}]" for code in [*code_points, 10**30]]
    escaped_texts += ["[&notit; &ampamp; &#49a &#xg &#-1; &nbsp&nbsp; &hyphen &&lt]"]
    pages = {rows.table([[text]]): html.unescape(text) for text in escaped_texts}
    check(markup.tables("x")[0]["rows"][0][0], pages)


def test_element_lookup_handles_deep_nesting_and_preceding_attributes(spark):
    def page_with_attributes(attributes):
        return rows.page().replace(" id=", f" {attributes} id=")

    nested_html = (
        "<div><section>" * 200 + "<span>deep</span>" + "</section></div>" * 200
    )
    pages = [
        rows.page().replace("<h1>Name</h1>", nested_html),
        rows.page().replace("<span>Options</span>", nested_html),
        rows.page(price="<span>" * 200 + "1,010.25" + "</span>" * 200),
        rows.page().replace(' id="', '\nID  =  "'),
        rows.page(before='<p id="quote-market-notice"></p><i id="quote-header-info"/>'),
        page_with_attributes(f'data-state="{"x" * 50_000}"'),
        page_with_attributes('title="a<b" hidden'),
        page_with_attributes("title='</div><span>no</span><select>'"),
    ]
    extracted_fields = struct(
        markup.extract_text_at_path("x", SITE.header_id, SITE.price_path),
        markup.extract_descendant_text("x", SITE.notice_id, "span"),
        size(markup.extract_menu_options("x", SITE.menu_id)),
        markup.has_row_after_menu("x", SITE.menu_id),
    )
    pages_df = rows.create_df(
        spark, schema(html=TEXT), [{"html": page} for page in pages]
    )
    actual = (
        pages_df.select(markup.strip_hidden_markup("html").alias("x"))
        .select(extracted_fields)
        .collect()
    )
    assert [row[0] for row in actual] == [("1,010.25", "market open", 1, True)] * len(
        pages
    )


def test_large_page_is_parsed_without_truncation(check):
    filler = "<div><p>text<br><span>more</span></div>" * 20_000
    long_page = rows.page(rows.table([rows.cells()] * 3000), before=filler)
    long_page = long_page.replace("<span>Options</span>", filler)
    sizes = array(
        size(markup.tables("x")[0]["rows"]),
        size(markup.extract_menu_options("x", SITE.menu_id)),
    )
    check(sizes, {long_page: [3000, 1]})


def test_strip_hidden_markup_ignores_delimiters_inside_comments_and_scripts(check):
    cases = {
        "a<!-- <script> -->b<SCRIPT src=x>'<!--'</SCRIPT >c": "abc",
        "a<scripted>b<!-- never closed": "a<scripted>b",
    }
    check(markup.strip_hidden_markup("x"), cases)


def test_missing_element_does_not_fall_back_to_adjacent_element(check):
    price = markup.extract_text_at_path("x", SITE.header_id, SITE.price_path)
    notice = markup.extract_descendant_text("x", SITE.notice_id, "span")
    nested_page = rows.page(price="<span>1</span>.5", notice="<span>op</span>en")
    cases = {
        rows.page(): ["1,010.25", "market open"],
        rows.page(price=None): [None, "market open"],
        rows.page(notice=None): ["1,010.25", None],
        rows.page(price="", notice=""): ["", ""],
        nested_page: ["1.5", "open"],
        nested_page.replace('"', "").replace("div", "DIV"): ["1.5", "open"],
        nested_page.replace(" id=", " data-id="): [None, None],
        nested_page.replace(
            "<div><div><div>", "<div><div><div></div><div><b><span>9</span></b>"
        ): [
            "1.5",
            "open",
        ],
        None: [None, None],
    }
    check(array(price, notice), cases)


def test_menu_outside_container_element_is_ignored(check):
    menu = f"<select>{rows.EXPIRATION_MENU_HTML}</select>"
    moved_menu_page = (
        rows.page().replace(menu, "").replace("</body>", f"<div>{menu}</div></body>")
    )
    cases = {rows.page(): [("1710460800", "March 15, 2024")], moved_menu_page: None}
    check(markup.extract_menu_options("x", SITE.menu_id), cases)
