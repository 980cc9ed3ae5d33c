"""Synthetic input tables for tests. All names and malformed records are fictional."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.tables import INPUT_TABLES, Table

MONDAY = date(2024, 7, 1)
NOON = datetime(2024, 8, 1, 12)
LARGE_STORE_ID = 5_000_000_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date for a 1-based day number, where day 1 is a Monday."""
    return MONDAY + timedelta(days=number - 1)


def make_linear_series(
    days: Iterable[int], store: int = 1, product: int = 1
) -> list[tuple]:
    """Build daily sales rows for one series, with ``t`` units sold on day ``t``."""
    return [
        (store * 1_000_000 + product * 1_000 + t, store, product, day(t), t, 0)
        for t in days
    ]


def upload(
    upload_id: int,
    t: int,
    units: int | None,
    store: int = 1,
    product: int = 1,
    hour: int = 0,
) -> tuple:
    return (
        upload_id,
        NOON + timedelta(hours=hour),
        store,
        product,
        day(t).isoformat(),
        units,
        0,
        None,
    )


def make_csv_lines(file_name: str, units_by_day: dict[int, int]) -> list[tuple]:
    """Build the numbered lines of an archived CSV file for store 1 and product 1."""
    lines = [
        "header",
        *(f"1,1,{day(t)},{units},0" for t, units in units_by_day.items()),
    ]
    return [(file_name, *line) for line in enumerate(lines, 1)]


def append_input_file(source: str | Path, table: Table, rows: Sequence[tuple]) -> Path:
    """Append a Parquet file to an input table. Modification times increase so streams read the files in order."""
    table_dir = Path(source) / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    os.utime(path, (NOON.timestamp() + file_index,) * 2)
    return path


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    assert tables.keys() <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        append_input_file(folder, table, tables.get(table.name, []))
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    stores = [
        (-2, "quay"),
        (1, "Quay"),
        (2, "Quay "),
        (3, "Twin"),
        (4, "Twin"),
        (6, "Caf\u00e9"),
        (7, "Cafe\u0301"),
    ]
    stores += [
        (8, "\U0001f950 'Row', \"9\""),
        (9, "\uff2dill"),
        (10, ""),
        (LARGE_STORE_ID, "Far"),
    ]
    products = [
        (1, "Tea", "Drinks", 9000),
        (2, "Bun", "Bakery", 5200),
        (3, "Pie", "bakery", -5),
        (4, "Jam", "", 0),
    ]
    products += [
        (5, "Same", "Drinks", 70),
        (6, "Same", "Drinks", 80),
        (7, "all", "all", 10**15),
    ]
    store_ids = [-2, 1, 2, 3, 6, 99, LARGE_STORE_ID]
    product_ids = [1, 2, 3, 5, 7, 99]
    first_day = date(2023, 11, 8)
    dates = [first_day + timedelta(days=t) for t in range(100)]

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def with_duplicates(rows):
        duplicated = (
            rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(duplicated, len(duplicated))

    history = [(1, 1, dates[60], units, 0) for units in range(40)]
    for store, product in rng.sample(
        [(s, p) for s in store_ids for p in product_ids], 24
    ):
        base_units = rng.choice([0, 4, 9, 30, 400])
        start = rng.choice([0, 0, 0, 30, 80, 85, 86, 97])
        stockout_days = range(rng.randrange(100), 100)[: rng.randrange(7)]
        for t in range(start, rng.choice([100, 100, 100, 91, 50])):
            for _ in range(rng.choices([0, 1, 2, 3], [3, 93, 3, 1])[0]):
                promo = rng.choices([0, 1, 2], [88, 10, 2])[0]
                units = round(
                    base_units * rng.uniform(0.6, 1.4) * (1.5 if promo else 1)
                )
                units = (
                    0
                    if t in stockout_days
                    else rng.choices([units, -3, 5 * units], [96, 2, 2])[0]
                )
                history.append((store, product, dates[t], units, promo))
    history.sort(
        key=lambda row: row[2] + timedelta(days=rng.choices([0, 20], [97, 3])[0])
    )

    bad_dates = [
        None,
        "",
        "2024-02-30",
        "2024-2-05",
        " 2024-02-05",
        "2024-02-05\n",
        "2024-02-05T00",
        "0000-01-01",
    ]
    uploads = [
        (
            upload_id,
            NOON + timedelta(hours=rng.randrange(3)),
            maybe_null(rng.choice(store_ids)),
            maybe_null(rng.choice(product_ids)),
            (
                rng.choice(bad_dates)
                if rng.random() < 0.1
                else str(dates[-1] + timedelta(days=offset))
            ),
            maybe_null(rng.choice([0, 4, -2, 700, 1900])),
            maybe_null(rng.randrange(2)),
            rng.choice([None, "", " two\nlines "]),
        )
        for upload_id, offset in zip(
            range(-5, 1500, 3), rng.choices([-97, -39, -13, -1, *range(10)], k=600)
        )
    ]
    till_lines = [
        (
            line_id,
            NOON + timedelta(hours=rng.randrange(120)),
            rng.choice(store_ids),
            maybe_null(rng.choice(product_ids)),
            maybe_null(
                NOON
                + timedelta(
                    hours=rng.choice([0, 11, 12, 13, 90]),
                    microseconds=-rng.randrange(2),
                )
            ),
            maybe_null(rng.randrange(-2, 6)),
            rng.choice([None, False, False, True]),
        )
        for line_id in range(300)
    ]
    csv_lines = [
        "1,2,2024-01-05,7,0",
        " 001 ,\t-2, 2024-02-29 ,-0,1\r",
        "",
        " \t\r",
        ",,,,",
        "1,2,2024-01-05,7,0,",
    ]
    csv_lines += ["1,2,2023-02-29,7,0", "1,2,2024-01-05,7,2", "1,2,2024-01-05,7,"]
    csv_lines += ["+1,2,x,7,9", "1,\u0662,2024-01-05,7,0", "junk"]
    csv_lines += [
        f"{'9' * 18},2,0001-01-01,7,1",
        f"{'1' * 19},2,2024-01-05,7,1",
        "1,2,2024-01-05,7\n,0",
        "\u00a0",
    ]
    forecasts = [
        (
            maybe_null(rng.choice([name for _, name in stores] + ["QUAY"])),
            maybe_null(rng.choice([row[1] for row in products] + [" Tea"])),
            maybe_null(rng.choice(dates[-7:])),
            maybe_null(rng.choice([-900, 0, 3, 250, 250, 800])),
        )
        for _ in range(400)
    ]
    drafts = [
        (
            plan,
            maybe_null(rng.choice(store_ids)),
            maybe_null(rng.choice(product_ids)),
            maybe_null(rng.randrange(-9, limit)),
        )
        for plan, limit in [("bold", 3000), ("Bold", 12)]
        for _ in range(50)
    ]
    updates = [
        (seq, rng.choice([None, 1, 2, 3, 50]), rng.choice([None, "Quay", " New", ""]))
        for seq in range(20)
    ]
    return {
        "stores": stores,
        "products": products,
        "product_prices": [(1, 250), (2, 250), (3, None), (4, -7), (7, 99), (99, 1)],
        "daily_sales": rng.sample(
            [(3 * index - 9, *row) for index, row in enumerate(history)], len(history)
        ),
        "sales_uploads": with_duplicates(uploads),
        "till_lines": with_duplicates(till_lines),
        "sales_csv_lines": [
            (name, line_no, text)
            for name in ("a.csv", "")
            for line_no, text in enumerate(csv_lines * 2, 1)
        ],
        "store_updates": with_duplicates(updates),
        "planner_forecasts": with_duplicates([(None, None, None, None), *forecasts]),
        "draft_plans": [
            *with_duplicates(drafts),
            ("blank", None, 1, 5),
            ("modest", 1, 1, 2),
        ],
    }


def make_boundary_value_tables() -> dict[str, list[tuple]]:
    """Build edge-case tables with IDs, quantities and dates near the limits of their data types."""
    tables = make_edge_case_tables(seed=2)
    store_id_map = {-2: -(2**63), LARGE_STORE_ID: 2**63 - 50}
    for name, idx in {
        "stores": 0,
        "daily_sales": 1,
        "sales_uploads": 2,
        "till_lines": 2,
        "draft_plans": 1,
    }.items():
        tables[name] = [
            (*row[:idx], store_id_map.get(row[idx], row[idx]), *row[idx + 1 :])
            for row in tables[name]
        ]
    tables["daily_sales"] = [
        (
            sale_id * 10**15 - 2**62,
            *sale_key,
            units * (1 if sale_id % 97 else 10**10),
            -promo,
        )
        for sale_id, *sale_key, units, promo in tables["daily_sales"]
    ] + [(5, 1, 1, date(1969, 12, 30), 3, 0)]
    for received_at in (datetime.min, datetime(1582, 10, 10), datetime.max):
        tables["sales_uploads"].append(
            (
                10**6 + received_at.year,
                received_at,
                1,
                1,
                str(received_at.date()),
                5,
                0,
                None,
            )
        )
    tables["planner_forecasts"] = [
        (*row, units and units * 10**12) for *row, units in tables["planner_forecasts"]
    ]
    return tables
