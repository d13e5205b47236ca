"""Slow, simple reference implementations of the page and CSV jobs using stdlib parsers."""

import csv
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, time
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html.parser import HTMLParser

from tests import rows


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def below(self, tag=None) -> list["Element"]:
        descendants = []
        for child in self.children:
            if isinstance(child, Element):
                descendants += [child] * (tag in (None, child.tag)) + child.below(tag)
        return descendants

    def own(self, tag) -> list["Element"]:
        return [child for child in self.children if getattr(child, "tag", None) == tag]

    def with_id(self, element_id) -> list["Element"]:
        return [
            element
            for element in self.below()
            if element.attributes.get("id") == element_id
        ]

    def raw_text(self) -> str:
        return "".join(
            part if isinstance(part, str) else part.raw_text() for part in self.children
        )

    def text(self) -> str:
        return self.raw_text().strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in ("br", "meta", "input"):
            self.open.append(element)

    def handle_endtag(self, tag):
        assert self.open.pop().tag == tag

    def handle_data(self, data):
        self.open[-1].children.append(data)


class Page:
    def __init__(self, html):
        builder = _TreeBuilder()
        builder.feed(html or "")
        root = builder.open[0]
        self.tables = [
            (
                [cell.text() for cell in table.below("th")],
                [
                    [c.text() for c in row.own("td")]
                    for row in table.below("tr")
                    if row.own("td")
                ],
            )
            for table in root.below("table")
        ]
        prices = [
            span.text()
            for header in root.with_id("quote-header-info")
            for outer_div in header.own("div")[1:2]
            for middle_div in outer_div.own("div")[:1]
            for inner_div in middle_div.own("div")
            for span in inner_div.own("span")[:1]
        ]
        notices = [
            s.text()
            for node in root.with_id("quote-market-notice")
            for s in node.below("span")
        ]
        self.price = next(iter(prices), None)
        self.notice = next(iter(notices), None)
        self.is_complete = bool(prices and notices)
        self.options, self.has_calls = [], False
        menus = [
            menu
            for node in root.with_id("main-0-Quote-Proxy")
            for menu in node.below("select")
        ]
        if menus:
            options = [option for option in menus[0].below("option") if option.text()]
            self.options = [
                (option.attributes.get("value"), option.text()) for option in options
            ]
            elements = root.below()
            sections = [
                e for e in elements[elements.index(menus[0]) :] if e.tag == "section"
            ]
            self.has_calls = bool(sections and sections[0].below("td"))


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@cache
def loads(folder: str) -> list[dict]:
    """Return deduplicated page loads sorted by attempt and ID, with ``page`` and ``ok`` added."""
    unique_loads = {
        load["load_id"]: load for load in rows.read(folder, "page_loads")
    }.values()
    return [
        load
        | {"page": Page(load["html"]), "ok": load["final_url"] == load["requested_url"]}
        for load in sorted(
            unique_loads, key=lambda load: (load["attempt"], load["load_id"])
        )
    ]


def get_successful_loads(folder: str, kind: str) -> list[dict]:
    return [load for load in loads(folder) if load["kind"] == kind and load["ok"]]


def pulls(folder: str) -> dict:
    return group_by(loads(folder), lambda load: (load["symbol"], load["download_ts"]))


def group_chain_loads(pull: list[dict]) -> dict:
    chain_loads = [
        load
        for load in pull
        if load["kind"] == "chain" and load["expiry_idx"] is not None
    ]
    return group_by(chain_loads, lambda load: load["expiry_idx"])


def simulate_pull(pull: list[dict]) -> tuple[list[dict], str]:
    """Return a pull's completed chain loads and its final status."""
    completed_loads = []
    for _, attempts in sorted(group_chain_loads(pull).items()):
        successful_loads = [
            load for load in attempts if load["ok"] and load["attempt"] <= 4
        ]
        if not successful_loads:
            return completed_loads, "not_found"
        if not successful_loads[0]["page"].is_complete:
            return completed_loads, "no_data"
        completed_loads.append(successful_loads[0])
    return completed_loads, "ok"


def number(text, kind):
    text = (text or "").replace(",", "").replace("%", "")
    if not re.fullmatch(r"[+-]?[0-9]+" + ("" if kind is int else r"(\.[0-9]+)?"), text):
        return None
    if kind is Decimal:
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return kind(text)


def parse_timestamp(text, *patterns):
    for pattern in patterns:
        try:
            return datetime.strptime(text or "", pattern)
        except ValueError:
            continue
    return None


def long_date(text):
    ts = parse_timestamp(text, "%B %d, %Y")
    return ts.date() if ts and text.isascii() else None


def cell(headers, cells, header):
    index = headers.index(header) if header in headers else len(cells)
    return cells[index] or None if index < len(cells) else None


def parse_chain_row(headers, cells) -> list:
    column_types = [Decimal] * 5 + [float, int, int, float]
    name, *numeric_cells = (cell(headers, cells, header) for header in rows.HEADERS)
    return [name, *map(number, numeric_cells, column_types)]


def option_type(contract_name):
    match = re.search(r"[0-9]{6}([CP])[0-9]{8}\Z", contract_name or "")
    return match and {"C": "Call", "P": "Put"}[match[1]]


def expected_scraped_quotes(folder: str) -> list[tuple]:
    quotes = []
    for key, pull in pulls(folder).items():
        for load in simulate_pull(pull)[0]:
            page = load["page"]
            ticker, seconds = re.search(
                r"\?p=(.*)&date=(\d+)", load["requested_url"]
            ).groups()
            expiration = datetime.fromtimestamp(int(seconds), UTC).date()
            metadata = (
                expiration,
                number(page.price, Decimal),
                page.notice,
                ticker or None,
            )
            for headers, body in page.tables:
                for values in (parse_chain_row(headers, cells) for cells in body):
                    if page.has_calls and len(headers) == 10 and values[0]:
                        quotes.append(
                            (*key, *values, *metadata, option_type(values[0]))
                        )
    return quotes


def read_stored_lists(folder: str) -> dict:
    entries = sorted(
        rows.read(folder, "symbol_lists"), key=lambda entry: entry["entry_id"]
    )
    entries_by_day = group_by(entries, lambda entry: entry["list_date"])
    return {
        day: [entry["symbol"] for entry in group]
        for day, group in entries_by_day.items()
    }


def build_fetched_lists(folder: str) -> dict:
    pages_by_day = defaultdict(dict)
    fetches = rows.read(folder, "listing_pages")
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["fetched_ts"], fetch["listing_id"])
    ):
        tables = Page(fetch["html"]).tables[:2]
        if len(tables) == 2 and all("Symbol" in headers for headers, _ in tables):
            symbols = [
                cell(headers, cells, "Symbol")
                for headers, body in tables
                for cells in body
            ]
            pages_by_day[fetch["fetched_ts"].date()].setdefault(
                fetch["page_url"], symbols
            )
    return {
        day: [symbol for url in sorted(pages) for symbol in pages[url]] + ["SPY", "QQQ"]
        for day, pages in pages_by_day.items()
    }


def list_date(symbol_lists: dict, as_of_date):
    return max((day for day in symbol_lists if day <= as_of_date), default=None)


def is_listed_in_session(symbol_lists: dict, symbol: str, ts: datetime) -> bool:
    in_session = ts.weekday() < 5 and time(9, 45, 30) < ts.time() < time(16, 15)
    return in_session and symbol in symbol_lists.get(
        list_date(symbol_lists, ts.date()), []
    )


def sum_stored_volume(folder: str) -> dict:
    """Sum volume by day, symbol and contract, returning None for all-null groups."""
    snapshots = rows.read(folder, "option_snapshots")
    groups = group_by(
        snapshots,
        lambda row: (row["download_date"], row["symbol"], row["contract_name"]),
    )
    non_null_volumes = {
        key: [r["volume"] for r in group if r["volume"] is not None]
        for key, group in groups.items()
    }
    return {
        key: sum(volumes) if volumes else None
        for key, volumes in non_null_volumes.items()
    }


def increments(readings, high_water_marks: dict) -> list[tuple]:
    """Convert (symbol, name, ts, total) readings to (symbol, name, ts, max total, increment)."""
    high_water_marks = dict(high_water_marks)
    results = []
    for (symbol, name, ts), versions in sorted(
        group_by(readings, lambda row: row[:3]).items()
    ):
        total = max((row[3] for row in versions if row[3] is not None), default=None)
        previous_max = max(high_water_marks.get((ts.date(), symbol, name)) or 0, 0)
        high_water_marks[ts.date(), symbol, name] = max(previous_max, total or 0)
        results.append((symbol, name, ts, total, max((total or 0) - previous_max, 0)))
    return results


def expected_imported_lines(folder: str) -> list[tuple]:
    lines = rows.read(folder, "export_lines")
    header_lines = {
        line["file_name"]: line["line_text"] for line in lines if line["line_no"] == 1
    }
    records = []
    for line in lines:
        if line["line_no"] > 1:
            status, *values = _parse_export_line(
                line["line_text"], header_lines.get(line["file_name"])
            )
            records.append(
                (line["file_name"], line["line_no"], status, *(values or [None] * 17))
            )
    return records


def _parse_export_line(text, header_text) -> list:
    if text in ("", header_text):
        return ["header" if text else "blank"]
    if header_text is None or text.count('"') % 2:
        return ["malformed"]
    headers, cells = csv.reader([header_text, text])
    if len(headers) != len(cells):
        return ["malformed"]

    def get_field(header):
        return cell(headers, cells, header)

    if not (get_field("Symbol") and get_field("Contract Name")):
        return ["no_key"]
    ts = parse_timestamp(
        get_field("Download DateTime"), "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"
    )
    if ts is None:
        return ["bad_time"]
    metadata = [
        long_date(get_field("Expiration Date")),
        number(get_field("Price @ DL Time"), Decimal),
    ]
    text_fields = map(get_field, ["Source Time", "Source Symbol", "Option Type"])
    return [
        "ok",
        get_field("Symbol"),
        ts,
        *parse_chain_row(headers, cells),
        *metadata,
        *text_fields,
    ]
