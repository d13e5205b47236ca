"""Small synthetic dataset of edge cases: ties, nulls, duplicates, boundary values and malformed text.

Values are sampled from short lists, so that nearly every tie-break and boundary rule is exercised.
"""

import csv
import io
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from chaintape.schemas import EXPORT_HEADERS
from chaintape.sources.dataset import TABLES
from tests import rows

# Daylight saving time starts in New York on Sunday, March 10: clocks skip from 02:00 to 03:00.
DAYS = [date(2024, 3, day) for day in (1, 4, 5, 6, 7, 8, 10, 11, 12)]
TIMES = (
    "00:00 02:30 09:45 09:45:30 09:45:30.000001 10:00 10:00:00.000001 10:07:13.25 10:15 10:45 "
    "11:30 12:00 12:45:00.000001 13:05 15:30 15:59:59.999999 16:15 16:15:00.000001 23:59:59.999999"
).split()
SYMBOLS = ["HOT"] * 6 + [
    "AAA",
    "aaa",
    "AAA ",
    "^IDX",
    "B-C",
    "Ü",
    "Ａ",
    "\U0001f600",
    "SPY",
    "",
]
LISTED_SYMBOLS = sorted(set(SYMBOLS)) + [f"L{i}" for i in range(36)] + [None]
CONTRACT_NAMES = (
    [rows.CALL] * 4
    + [rows.PUT] * 2
    + [
        "AAA240419C00012000",
        "ABCDEC240308P00012000",
        "240230C00000000",
        "-",
        rows.CALL.lower(),
        rows.PUT + "\n",
    ]
)
EXPIRATIONS = [None, date(2024, 3, 8), date(2024, 3, 15), date(2024, 4, 7)]
PRICES = [None, *map(Decimal, ["0", "10", "10", "11", "12", "1234.5678"])]
NOTICES = ["Priced at 9:45 AM, market open"] * 9 + [
    "Priced at 12:05 PM, market open",
    "Priced at 12:05 AM, market open",
    "Priced at 09:45 AM, market open",
    "Priced at 1:00 PM, market open\n",
    "Priced at 4:00 PM, market closed",
    ' "late", or\r\nnot\\ ',
    "価格",
    "",
    None,
]
NUMBERS = [
    "7",
    "1,234",
    "+3",
    "-1",
    "2.50",
    "5%",
    "1e3",
    ".5",
    "5.",
    "-",
    "—",
    "N/A",
    "",
    "٣",
]


def write_dataset(folder: Path, seed: int | None) -> str:
    """Write all input tables as Parquet. The tables are empty if ``seed`` is None."""
    tables = {} if seed is None else _generate_tables(random.Random(seed))
    for name, schema in TABLES.items():
        pq.write_table(
            rows.arrow(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    loads = _generate_page_loads(rng)
    return {
        "option_snapshots": _generate_snapshots(rng),
        "option_quotes": _generate_quotes(rng),
        "page_loads": loads,
        "crawl_timings": _generate_timings(rng, loads),
        "symbol_lists": _lists(rng),
        "listing_pages": _generate_listings(rng),
        "symbol_lookups": _generate_lookups(rng),
        "export_lines": _generate_export_lines(rng),
    }


def _random_ids(rng, count):
    return rng.sample(range(-1000, 1_000_000), count)


def _random_timestamp(rng, days):
    return rows.at(rng.choice(TIMES), rng.choice(days))


def _random_quote_fields(rng):
    return {
        "symbol": rng.choice(SYMBOLS),
        "name": rng.choice(CONTRACT_NAMES),
        "strike": rng.choice(PRICES),
        "last_price": rng.choice(
            [None, Decimal(1), Decimal(1), Decimal(1), Decimal("2.0001")]
        ),
        "bid": rng.choice([None, Decimal(3), *[Decimal(1)] * 8]),
        "ask": rng.choice([None, *[Decimal(2)] * 9]),
        "pct_change": rng.choice([None, 0.1 + 0.2, -1e-7]),
        "open_interest": rng.choice([None, 9, *[5] * 8]),
        "implied_volatility": rng.choice([None, 0.0, 41.5, *[30.25] * 7]),
        "expiration_date": rng.choice(EXPIRATIONS),
        "underlying_price": rng.choice(PRICES),
        "source_time": rng.choice(NOTICES),
        "option_type": rng.choice([None, "Call", "Put", "call"]),
    }


def _generate_snapshots(rng):
    volumes = [None, -30, 0, 0, 0, 0, 1, 2, 7, 7]
    return [
        rows.snapshot(
            row_id,
            _random_timestamp(rng, DAYS[:-1]),
            rng.choice(volumes),
            **_random_quote_fields(rng),
        )
        for row_id in _random_ids(rng, 2500)
    ]


def _generate_quotes(rng):
    quotes = [
        rows.quote(
            quote_id,
            _random_timestamp(rng, DAYS[-4:]),
            rng.choice([None, -1, 0, 5, 5, *range(1, 60, 6)]),
            minutes_late=rng.choice([0, 1, 1, 15, 59, 60, 61, 3000]),
            **_random_quote_fields(rng),
        )
        for quote_id in _random_ids(rng, 1200)
    ]
    return quotes + rng.sample(quotes, 50) + quotes[:1] * 500


def _lists(rng):
    days = [DAYS[1], DAYS[2], DAYS[3], DAYS[5], DAYS[-2]]
    return [
        {
            "entry_id": entry_id,
            "symbol": rng.choice(LISTED_SYMBOLS),
            "list_date": rng.choice(days),
        }
        for entry_id in _random_ids(rng, 330)
    ]


def _generate_lookups(rng):
    tickers = [f"L{i}" for i in range(30)]
    url_templates = ["/quote/{0}?p={0}"] * 5 + [
        "/quote?x=1&p={0}#top",
        "/quote?p=&p={0}",
        "/lookup?p={0}",
    ]
    return [
        {
            "lookup_id": lookup_id,
            "symbol": rng.choice(tickers),
            "lookup_ts": rows.at("10:00", rng.choice(DAYS[:2])),
            "result_url": _maybe_null(
                rng, rng.choice(url_templates).format(rng.choice(tickers))
            ),
        }
        for lookup_id in _random_ids(rng, 60)
    ]


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _add_markup_noise(rng, text):
    """Return a random HTML representation of ``text``."""
    return rng.choice(
        [
            text,
            f'<a href="/x?a>b" title=it\'s>{text}</a>',
            f"&nbsp;<b>{text.replace(',', '&#44;').replace('+', '&#x2B;')}</b>\n ",
            f" {text.replace('%', '&percnt;')}<br><!-- 9 -->",
        ]
    )


def _random_chain_table(rng):
    headers = rng.choice(
        [
            *[rows.HEADERS] * 5,
            rows.HEADERS[::-1],
            [*rows.HEADERS[:8], "Volume", "Vola"],
            [*rows.HEADERS, "Extra"],
        ]
    )
    body = [
        [
            _add_markup_noise(
                rng,
                rng.choice(
                    [*CONTRACT_NAMES, ""] if header == "Contract Name" else NUMBERS
                ),
            )
            for header in headers[: rng.choice([3, 11, 11, 11])]
        ]
        for _ in range(rng.randrange(4))
    ]
    markup = rows.table(body, [_add_markup_noise(rng, header) for header in headers])
    if rng.random() < 0.3:
        markup = markup.replace("<td>", "<TD ALIGN=left>").replace(
            "</table>", "</TABLE >"
        )
    return markup


def _random_page(rng):
    options = [
        rows.EXPIRATION_MENU_HTML,
        "<OPTION selected value=1711065600> March&nbsp;22, 2024</OPTION>",
        "<option data-value='0' value='17'>February 30, 2024</option>",
        '<option value="">&nbsp;</option>',
        '<option value="">April 5, 2024</option>',
        "<option>Next week</option>",
    ]
    hidden_page = rows.page(price="1", notice="ghost")
    noise_prefixes = [
        "",
        f"<!--{hidden_page}-->",
        f"<script>'{hidden_page}'</script>",
        "<table></table>",
    ]
    return rows.page(
        calls=_random_chain_table(rng),
        puts=_random_chain_table(rng),
        price=_maybe_null(rng, _add_markup_noise(rng, rng.choice(NUMBERS))),
        notice=_maybe_null(
            rng,
            _add_markup_noise(rng, rng.choice(["Priced, open", "", "a &amp;lt; b"])),
        ),
        menu="".join(rng.choices(options, k=rng.randrange(5))),
        before=rng.choice(noise_prefixes),
    )


def _generate_page_loads(rng):
    pulls = [
        (rng.choice(SYMBOLS), _random_timestamp(rng, DAYS[-4:])) for _ in range(60)
    ]
    loads = []
    for load_id in _random_ids(rng, 600):
        symbol, ts = rng.choice(pulls)
        kind = rng.choice(["lookup", "index", "index", *["chain"] * 7])
        expiry_idx = rng.choice([None, 0, 0, 0, 1, 1, 3])
        attempt = rng.choice([1, 1, 2, 3, 4, 5])
        html = _maybe_null(rng, _random_page(rng))
        load = rows.load(
            load_id, html, expiry_idx, attempt, kind, symbol, download_ts=ts
        )
        if rng.random() < 0.15:
            load["final_url"] = rng.choice(
                [None, "http://q.example/lookup", "http://q.example/404"]
            )
        loads.append(load)
    return loads + rng.sample(loads, 30)


def _generate_timings(rng, loads):
    return [
        {
            "timing_id": timing_id,
            "symbol": _maybe_null(rng, rng.choice([load["symbol"]] * 4 + ["L1"])),
            "download_ts": load["download_ts"],
            "stage": rng.choice(
                ["Total Time", "Total Time", "total time", "Page Load"]
            ),
            "elapsed_s": rng.choice([0.0, 0.25, 2.5, 60.125]),
        }
        for timing_id, load in zip(_random_ids(rng, 150), loads, strict=False)
    ]


def _generate_listings(rng):
    def random_symbol_table():
        headers = rng.choice(
            [["Symbol", "Name"], ["Name", "Symbol"], ["Symbol"] * 2] * 3 + [["X"]]
        )
        cells = [_add_markup_noise(rng, symbol) for symbol in SYMBOLS]
        body = [
            rng.choices(cells, k=rng.choice([1, 2, 2])) for _ in range(rng.randrange(4))
        ]
        return rows.table(body, headers)

    return [
        {
            "listing_id": listing_id,
            "fetched_ts": rows.at(rng.choice(TIMES[:2]), rng.choice(DAYS[-5:])),
            "page_url": f"http://lists.example/{rng.choice('aBc')}",
            "html": _maybe_null(
                rng,
                "".join(random_symbol_table() for _ in range(rng.choice([1, 2, 3, 3]))),
            ),
        }
        for listing_id in _random_ids(rng, 40)
    ]


def _format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _random_export_field(rng, header):
    invalid_times = [
        "2024-02-30 16:20:00",
        "2024-03-04 24:00:00",
        "2024-03-04T16:20:00",
        "2024-03-04",
    ]
    days = ["2024-02-29", "2024-03-01", "2024-03-10"]
    valid_times = [
        f"{day} {time}"
        for day in days
        for time in ("02:30:00", "16:20:00.5", "17:00:00")
    ]
    choices = {
        "Symbol": [*SYMBOLS, "NEW"],
        "Contract Name": [*CONTRACT_NAMES[:-1], ""],
        "Download DateTime": valid_times * 3
        + invalid_times
        + ["2024-03-04 16:20:00.1234567"],
        "Expiration Date": ["March 1, 2024", "February 30, 2024", "Mar 1, 2024", ""],
        "Source Time": ['said "open", twice', " padded ", '"', ""],
    }
    return rng.choice(choices.get(header, [*NUMBERS, " 7"]))


def _generate_export_lines(rng):
    lines = []
    for file_no in range(8):
        headers = ["", *rng.sample([*EXPORT_HEADERS, "Currency"], len(EXPORT_HEADERS))]
        texts = [_format_csv_line(headers)]
        for _ in range(60):
            text = _format_csv_line(
                [_random_export_field(rng, header) for header in headers]
            )
            malformed = [
                "",
                texts[0],
                text[:40],
                f"{text},",
                f'{text[: text.rindex(",")]},"cut',
            ]
            texts.append(
                rng.choice(
                    [text] * 25 + malformed + ["," * (len(headers) - 1), texts[-1]]
                )
            )
        numbered = list(enumerate(texts, 1))[file_no == 0 :]
        lines += [
            {"file_name": f"{file_no}.csv", "line_no": n, "line_text": t}
            for n, t in numbered
        ]
    return lines
