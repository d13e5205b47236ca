"""Builders for small test inputs. All symbols, prices and pages are synthetic."""

import uuid
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chaintape import schemas

TUESDAY = date(2024, 3, 5)
WEDNESDAY = date(2024, 3, 6)
CALL = "AAA240315C00010000"
PUT = "AAA240315P00010000"
HEADERS = list(schemas.CHAIN_HEADERS)
EXPIRATION_MENU_HTML = '<option value="1710460800">March 15, 2024</option>'


def at(time_str: str, day: date = TUESDAY) -> datetime:
    return datetime.combine(day, time.fromisoformat(time_str))


def _make_reading(ts: datetime | str, symbol: str, name: str) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    return {
        "symbol": symbol,
        "source_symbol": symbol,
        "source_name": "Example Quotes",
        "contract_name": name,
        "download_ts": ts,
        "download_date": ts.date(),
        "download_time": ts.strftime("%H:%M:%S.%f"),
    }


def snapshot(row_id, ts, volume, symbol="AAA", name=CALL, **overrides) -> dict:
    return (
        _make_reading(ts, symbol, name)
        | {"row_id": row_id, "volume": volume}
        | overrides
    )


def quote(
    quote_id, ts, total, symbol="AAA", name=CALL, minutes_late=1, **overrides
) -> dict:
    row = _make_reading(ts, symbol, name) | {
        "quote_id": quote_id,
        "batch_id": 1,
        "cum_volume": total,
    }
    return (
        row
        | {"landed_ts": row["download_ts"] + timedelta(minutes=minutes_late)}
        | overrides
    )


def make_symbol_list(symbols, day=TUESDAY, first_id=1) -> list[dict]:
    entries = enumerate(symbols, first_id)
    return [
        {"entry_id": entry_id, "symbol": symbol, "list_date": day}
        for entry_id, symbol in entries
    ]


def load(
    load_id, html, expiry_idx=0, attempt=1, kind="chain", symbol="AAA", **overrides
) -> dict:
    url = f"http://quotes.example/quote/{symbol}/options?p={symbol}"
    if kind == "chain":
        url += f"&date={1710460800 + 604800 * (expiry_idx or 0)}"
    return {
        "load_id": load_id,
        "symbol": symbol,
        "download_ts": at("10:30"),
        "kind": kind,
        "expiry_idx": expiry_idx if kind == "chain" else None,
        "attempt": attempt,
        "requested_url": url,
        "final_url": url,
        "html": html,
    } | overrides


def cells(name=CALL, volume="1,234") -> list[str]:
    return [
        name,
        "10.00",
        "1.50",
        "1.40",
        "1.60",
        "+0.10",
        "12.5%",
        volume,
        "-",
        "30.00%",
    ]


def table(rows, headers=HEADERS) -> str:
    head = "".join(f"<th>{text}</th>" for text in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{text}</td>" for text in row) + "</tr>" for row in rows
    )
    return f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def page(
    calls=None,
    puts="",
    price="1,010.25",
    notice="market open",
    menu=EXPIRATION_MENU_HTML,
    before="",
) -> str:
    calls = table([cells()]) if calls is None else calls
    price = "" if price is None else f"<span>{price}</span><span>USD</span>"
    notice = "" if notice is None else f"<span>{notice}</span>"
    return (
        f'<html><body><select><option value="1">North</option></select>{before}'
        '<div id="main-0-Quote-Proxy"><div id="quote-header-info">'
        "<div><h1>Name</h1><div><div><span>Board</span></div></div></div>"
        f'<div><div><div>{price}<div id="quote-market-notice">{notice}</div></div></div></div>'
        f"</div><div><span>Options</span><select>{menu}</select></div>"
        f'<section class="calls">{calls}</section><section class="puts">{puts}</section>'
        "</div></body></html>"
    )


def arrow(schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, schema, rows: list[dict]):
    return spark.createDataFrame(arrow(schema, rows), schema)


def append_parquet_file(folder: str, schema, rows: list[dict]) -> str:
    """Write rows to a new Parquet file in ``folder``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow(schema, rows), f"{folder}/.{file_name}")
    Path(folder, f".{file_name}").rename(Path(folder, file_name))
    return folder


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def list_data_files(table_path: str) -> set[Path]:
    """Return the Parquet files in a table's partition directories."""
    return set(Path(table_path).glob("*=*/*.parquet"))
