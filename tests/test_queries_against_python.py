"""Compare queries that parse HTML or CSV against pure-Python reference implementations."""

from decimal import Decimal

from chaintape.queries import audits, lists, pages
from tests import plain, rows
from tests.compare import assert_same_rows, to_sorted_rows


def test_scrape_chains_to_table(spark, dataset):
    assert_same_rows(
        pages.scrape_chains_to_table(spark, dataset),
        plain.expected_scraped_quotes(dataset),
    )


def test_extract_html_tables(spark, dataset):
    all_pages = [
        ("page_loads", load["load_id"], load["page"]) for load in plain.loads(dataset)
    ]
    for listing in rows.read(dataset, "listing_pages"):
        all_pages.append(
            ("listing_pages", listing["listing_id"], plain.Page(listing["html"]))
        )
    expected = [
        (source_table, page_id, table_idx, row_idx, headers, cells)
        for source_table, page_id, page in all_pages
        for table_idx, (headers, body) in enumerate(page.tables)
        for row_idx, cells in enumerate(body)
    ]
    assert_same_rows(pages.extract_html_tables(spark, dataset), expected)


def test_type_quote_cells(spark, dataset):
    expected = []
    for load in plain.loads(dataset):
        for table_idx, (headers, body) in enumerate(load["page"].tables):
            for row_idx, cells in enumerate(body if len(headers) == 10 else []):
                values = plain.parse_chain_row(headers, cells)
                row_key = load["load_id"], table_idx, row_idx
                expected.append((*row_key, *values, plain.option_type(values[0])))
    assert_same_rows(pages.type_quote_cells(spark, dataset), expected)


def test_extract_expirations(spark, dataset):
    expected = []
    for load in plain.get_successful_loads(dataset, "index"):
        pull_key = load["symbol"], load["download_ts"]
        for expiry_idx, (value, text) in enumerate(load["page"].options):
            expected.append(
                (
                    load["load_id"],
                    expiry_idx,
                    *pull_key,
                    value,
                    text,
                    plain.long_date(text),
                )
            )
    assert_same_rows(pages.extract_expirations(spark, dataset), expected)


def test_extract_quote_headers(spark, dataset):
    expected = []
    for load in plain.get_successful_loads(dataset, "chain"):
        key = [
            load[name] for name in ("load_id", "symbol", "download_ts", "expiry_idx")
        ]
        page = load["page"]
        expected.append(
            (*key, page.price, plain.number(page.price, Decimal), page.notice)
        )
    assert_same_rows(pages.extract_quote_headers(spark, dataset), expected)


def test_settle_page_requests(spark, dataset):
    max_attempts = {"index": 3, "chain": 4}
    eligible_loads = [
        x
        for x in plain.loads(dataset)
        if x["attempt"] <= max_attempts.get(x["kind"], 0)
    ]
    key_columns = "symbol", "download_ts", "kind", "requested_url"
    expected = []
    for request_key, attempts in plain.group_by(
        eligible_loads, lambda x: tuple(map(x.get, key_columns))
    ).items():
        usable_loads = [
            x
            for x in attempts
            if x["ok"] and (x["kind"] == "chain" or x["page"].options)
        ]
        load = usable_loads[0] if usable_loads else attempts[-1]
        failure_status = (
            "lookup" if "lookup" in (load["final_url"] or "") else "not_found"
        )
        status = "ok" if load["ok"] else failure_status
        expected.append(
            (*request_key, load["load_id"], load["attempt"], status, bool(usable_loads))
        )
    assert_same_rows(pages.settle_page_requests(spark, dataset), expected)


def test_pull_outcomes(spark, dataset):
    expected = []
    for key, pull in plain.pulls(dataset).items():
        index_loads = [
            x for x in pull if x["kind"] == "index" and x["ok"] and x["attempt"] <= 3
        ]
        if any(load["page"].options for load in index_loads):
            processed_loads, outcome = plain.simulate_pull(pull)
            kept_count = sum(load["page"].has_calls for load in processed_loads)
            expected.append(
                (*key, outcome, kept_count, len(processed_loads) - kept_count)
            )
        else:
            is_renamed = any(
                x["kind"] == "lookup" and "quote" in (x["final_url"] or "")
                for x in pull
            )
            expected.append(
                (*key, "no_data" if index_loads and is_renamed else "not_found", 0, 0)
            )
    assert_same_rows(pages.pull_outcomes(spark, dataset), expected)


def test_chain_page_fates(spark, dataset):
    expected = []
    for key, pull in plain.pulls(dataset).items():
        processed_pages = {
            load["expiry_idx"]: load["page"] for load in plain.simulate_pull(pull)[0]
        }
        for expiry_idx, attempts in plain.group_chain_loads(pull).items():
            standalone_outcome = plain.simulate_pull(attempts)[1]
            status = "cut_off" if standalone_outcome == "ok" else standalone_outcome
            if expiry_idx in processed_pages:
                status = "kept" if processed_pages[expiry_idx].has_calls else "skipped"
            expected.append((*key, expiry_idx, status))
    assert_same_rows(pages.chain_page_fates(spark, dataset), expected)


def test_refetch_work_list(spark, dataset):
    expected = []
    for key, pull in plain.pulls(dataset).items():
        index_loads = [
            x for x in pull if x["kind"] == "index" and x["ok"] and x["page"].options
        ]
        for expiry_idx, (value, _) in enumerate(
            index_loads[0]["page"].options if index_loads else []
        ):
            attempts = plain.group_chain_loads(pull)[expiry_idx]
            successful_loads = [load for load in attempts if load["ok"]]
            if not any(load["page"].is_complete for load in successful_loads):
                reason = (
                    "incomplete"
                    if successful_loads
                    else "never_loaded" if attempts else "never_requested"
                )
                url = f"{index_loads[0]['requested_url']}&date={value or ''}"
                expected.append((*key, expiry_idx, reason, url))
    assert_same_rows(pages.refetch_work_list(spark, dataset), expected)


def test_build_request_urls(spark, dataset):
    stored_lists = plain.read_stored_lists(dataset)
    index_loads = [
        load
        for load in plain.get_successful_loads(dataset, "index")
        if load["page"].options
    ]
    latest_by_symbol = {
        x["symbol"]: x
        for x in sorted(index_loads, key=lambda x: (x["download_ts"], x["load_id"]))
    }
    expected = []
    for symbol in set(stored_lists[max(stored_lists)]) - {None}:
        urls = [f"http://quotes.example/quote/{symbol}/options?p={symbol}"]
        if load := latest_by_symbol.get(symbol):
            urls += [
                f"{load['requested_url']}&date={v or ''}"
                for v, _ in load["page"].options
            ]
        expected += [(symbol, url_idx, url) for url_idx, url in enumerate(urls)]
    assert_same_rows(pages.build_request_urls(spark, dataset), expected)


def test_page_layout_drift(spark, dataset):
    chain_tables = [
        (load["download_ts"], headers, len(body))
        for load in plain.get_successful_loads(dataset, "chain")
        for headers, body in load["page"].tables
        if "Contract Name" in headers
    ]
    expected = []
    for (day, _), tables in plain.group_by(
        chain_tables, lambda x: (x[0].date(), tuple(x[1]))
    ).items():
        timestamps, (headers, *_), row_counts = zip(*tables, strict=True)
        layout = "changed" if len(headers) == 10 else "wrong_width"
        if sorted(headers) == sorted(rows.HEADERS):
            layout = "expected" if headers == rows.HEADERS else "reordered"
        expected.append(
            (day, headers, layout, len(tables), sum(row_counts), min(timestamps))
        )
    assert_same_rows(pages.page_layout_drift(spark, dataset), expected)


def test_refresh_symbol_list(spark, dataset):
    stored_lists = plain.read_stored_lists(dataset)
    expected = [
        (day, position, symbol, day not in stored_lists)
        for day, symbols in (plain.build_fetched_lists(dataset) | stored_lists).items()
        for position, symbol in enumerate(symbols)
    ]
    assert_same_rows(lists.refresh_symbol_list(spark, dataset), expected)


def test_build_symbol_lists(spark, dataset):
    actual = to_sorted_rows(lists.build_symbol_lists(spark, dataset))
    expected = sorted(plain.build_fetched_lists(dataset).items())
    assert [row[1:] for row in actual] == [
        (symbol, day) for day, symbols in expected for symbol in symbols
    ]
    assert len({row[0] for row in actual}) == len(actual)


def get_exported_readings(dataset):
    valid_lines = [
        line for line in plain.expected_imported_lines(dataset) if line[2] == "ok"
    ]
    return [(line[3], line[5], line[4], line[12]) for line in valid_lines]


def test_reconcile_with_eod_download(spark, dataset):
    stored_volumes = plain.sum_stored_volume(dataset)
    exported = plain.group_by(
        get_exported_readings(dataset), lambda row: (row[2].date(), *row[:2])
    )
    common_keys = {key[:2] for key in stored_volumes} & {key[:2] for key in exported}
    expected = []
    for key in [key for key in {*stored_volumes, *exported} if key[:2] in common_keys]:
        eod_total = max(
            (row[3] for row in exported[key] if row[3] is not None), default=None
        )
        stored_total = stored_volumes.get(key)
        status = "unknown"
        if None not in (eod_total, stored_total):
            status = (
                "match"
                if stored_total == eod_total
                else "under" if stored_total < eod_total else "over"
            )
        expected.append((*key, eod_total, stored_total, status))
    assert_same_rows(audits.reconcile_with_eod_download(spark, dataset), expected)
