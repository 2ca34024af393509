"""Small, seeded test tables with a high proportion of edge cases.

All data, including the malformed CSV text, is synthetic. Values are drawn from narrow ranges, so
ties, duplicates and boundary values occur often.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallywatch.sources.tables import TABLE_SCHEMAS
from tests.helpers import make_arrow_table, line, monthly_invoices

# The last two sort in opposite orders by code point and by UTF-16 code unit.
VENDORS = [
    None,
    "",
    "None",
    "acme",
    "ACME",
    " acme ",
    'Smith, "Sons"',
    "#7",
    "ｚ",
    "\U0001f600",
]
ITEMS = [None, "", "rent", "RENT", "power, metered", "ｚ", "\U0001f600"]
TYPICAL_AMOUNTS = [0.005, 1.005, 9.99, 29.0, 29.0, 120.0, 900.0, 5000.0]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -2.675,
    -500.0,
    -20_000.0,
    99.995,
    100.0,
]
LARGE_AMOUNTS = [999.99, 1000.0, 9999.99, 10_000.0, 15_000.0, 250_000.0]
PERIOD_DAYS = [-5, 1, 7, 7, 30, 30, 91, 92, 365]
MALFORMED_FIELDS = [
    "1/5/2020",
    "01.02.2024",
    "2021-02-30",
    "pending",
    "$5.00",
    '"5,00"',
    '""',
]
HOT_INVOICE_ID = "busy"


def _maybe_null(rng: random.Random, value, null_probability: float = 0.05):
    return None if rng.random() < null_probability else value


def _generate_amount(rng: random.Random, typical_amount: float) -> float | None:
    return rng.choices(
        [typical_amount, rng.choice(EDGE_CASE_AMOUNTS), rng.choice(LARGE_AMOUNTS)],
        [8, 1, 1],
    )[0]


def _generate_period(rng: random.Random, invoice_date: date) -> tuple:
    start = rng.choice(
        [invoice_date, invoice_date - timedelta(days=invoice_date.weekday())]
    )
    end = start + timedelta(days=rng.choice(PERIOD_DAYS) - 1)
    return _maybe_null(rng, start, 0.15), _maybe_null(rng, end, 0.15)


def _generate_invoice(
    rng: random.Random, invoice_id, vendor, invoice_date: date, typical_amount: float
) -> tuple:
    due_date = invoice_date + timedelta(days=rng.choice([-1, 14, 30, 30]))
    dates = (
        _maybe_null(rng, invoice_date, 0.03),
        _maybe_null(rng, due_date),
        *_generate_period(rng, invoice_date),
    )
    return (invoice_id, *dates, _generate_amount(rng, typical_amount), vendor)


def _generate_billing_days(rng: random.Random) -> list[date]:
    days, month = [], 2019 * 12 + rng.randrange(12)
    month_steps = rng.choice([[1] * 12 + [2, 4, 5, 13], [1, 3, 3, 3, 3, 6]])
    while month < 2025 * 12 + 2:
        start = date(month // 12, month % 12 + 1, 1)
        offsets = rng.choices([0, 9, 9, 13, 27, 30], k=rng.choice([1, 1, 1, 2, 3]))
        days += [start + timedelta(days=offset) for offset in offsets]
        month += rng.choice(month_steps)
    return days


def _generate_invoices(rng: random.Random) -> list[tuple]:
    schedules = {
        vendor: _generate_billing_days(rng)
        for vendor in VENDORS + [f"v{n}" for n in range(12)]
    }
    schedules["giant"] = [
        date(2024, 8, 1) + timedelta(days=rng.randrange(60)) for _ in range(300)
    ]
    schedules["giant"] += [date(2024, 9, 2)] * 150
    rows = []
    for vendor, days in schedules.items():
        typical_amount = rng.choice(TYPICAL_AMOUNTS)
        for invoice_date in days:
            ids = [
                f"i{len(rows)}",
                f"i{rng.randrange(200)}",
                None,
                HOT_INVOICE_ID,
                "",
                " I1",
            ]
            invoice_id = rng.choices(ids, [170, 10, 10, 8, 1, 1])[0]
            rows.append(
                _generate_invoice(rng, invoice_id, vendor, invoice_date, typical_amount)
            )
    rows.append(("old", date(1500, 3, 1), None, None, None, 3e17, "v0"))
    rows.append(
        ("far", date(2044, 2, 29), None, None, date(2099, 12, 31), -100.01, "v1")
    )
    rows.append(("never", None, None, None, None, 50_000.0, "undated"))
    return rows + rng.choices(rows, k=40) + [rows[3]] * 20


def _generate_line_items(rng: random.Random, invoices: list[tuple]) -> list[tuple]:
    headers = [row[:2] for row in invoices for _ in range(rng.choice([0, 1, 2, 3]))]
    headers += [(HOT_INVOICE_ID, date(2024, 9, 2))] * 150 + [("unknown", None)] * 8
    rows = [
        (
            invoice_id,
            _maybe_null(rng, f"l{rng.randrange(3000)}"),
            *_generate_period(rng, invoice_date or date(2022, 2, 2)),
            _generate_amount(rng, rng.choice(TYPICAL_AMOUNTS)),
            rng.choice(ITEMS),
        )
        for invoice_id, invoice_date in headers
    ]
    return rows + rng.choices(rows, k=60)


def _generate_changes(rng: random.Random, invoices: list[tuple]) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(1000), 160):
        invoice_id = rng.choice(
            [f"i{rng.randrange(900)}", f"new{rng.randrange(30)}", HOT_INVOICE_ID]
        )
        changed_at = datetime(2025, 1, 1) + timedelta(
            hours=rng.randrange(90) * 24 + rng.choice([0, 23])
        )
        fields = [None] * 6 if rng.random() < 0.2 else rng.choice(invoices)[1:]
        rows.append((change_id, changed_at, rng.random() < 0.2, invoice_id, *fields))
    return rows + rng.choices(rows, k=15)


def _generate_links(rng: random.Random) -> list[tuple]:
    chain = [f"c{n}" for n in rng.sample(range(70), 70)] + ["v2", "v3"]
    edges = list(zip(chain, chain[1:])) + [("giant", f"spoke{n}") for n in range(25)]
    edges += [("ｚ", "\U0001f600"), ("\U0001f600", "ｚ"), ("acme", "acme"), ("", "v4")]
    edges += [
        ("v5", "v6"),
        ("v6", "v7"),
        ("v7", "v5"),
        (None, "v8"),
        ("v9", None),
        (None, None),
    ]
    return [(link_id, *edge) for link_id, edge in enumerate(edges)]


def _format_csv_field(value) -> str:
    if value is None or value in (math.inf, -math.inf):
        return ""
    text = "NaN" if value != value else str(value)
    return '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text


def _generate_csv_lines(
    rng: random.Random, rows: list[tuple], header: str
) -> list[tuple]:
    first_lines = {"a.csv": header, "_b 1+1=%.csv": "﻿renamed,header", "é.csv": ""}
    files = {name: [first_line] for name, first_line in first_lines.items()}
    for row in rows:
        fields = [_format_csv_field(value) for value in row]
        if rng.random() < 0.08:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        fields = rng.choices([fields, fields[:2], fields + ["x", ""]], [40, 1, 1])[0]
        text = rng.choices(
            [",".join(fields), "", "  ", ",,,,,,", header], [200, 1, 1, 1, 1]
        )[0]
        files[rng.choice(list(first_lines))].append(text)
    files["header only.csv"] = [header]
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    return [
        (
            review_id,
            rng.choices([f"i{rng.randrange(1500)}", HOT_INVOICE_ID], [9, 1])[0],
            date(2022, 1, 1) + timedelta(days=rng.randrange(1100)),
            _maybe_null(rng, rng.random() < 0.2),
        )
        for review_id in range(300)
    ]


def build_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    invoices = _generate_invoices(rng)
    line_items = _generate_line_items(rng, invoices)
    subscription = monthly_invoices(
        "subscription", 12, 12, 12, 13, 13, 1300, 13, 14, 14, 9000
    )
    invoices += (
        subscription + subscription[-1:] + monthly_invoices("doubled", 9000, 9000)
    )
    invoices += invoices[-1:] * 2
    line_items += [line(row[0], amount=row[5]) for row in subscription]
    tables = {
        "invoices": invoices,
        "line_items": line_items,
        "invoice_changes": _generate_changes(rng, invoices),
        "vendor_links": _generate_links(rng),
        "invoice_reviews": _generate_reviews(rng),
        "invoice_csv": _generate_csv_lines(
            rng, invoices, ",".join(TABLE_SCHEMAS["invoices"].names)
        ),
        "line_item_csv": _generate_csv_lines(
            rng, line_items, ",".join(TABLE_SCHEMAS["line_items"].names)
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
