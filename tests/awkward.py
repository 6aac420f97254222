"""Small input tables in which nearly every row is an edge case. All data is synthetic, including the corruption."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from stocktide.sources.schemas import LAKE_TABLES

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
ID_MAX, ID_MIN = 2**63 - 1, -(2**63)

EDGE_CASE_NAMES = (
    "Oat Milk",
    "oat milk",
    " Oat Milk ",
    '5" Pie, Hot',
    '"',
    '""',
    '"quoted"',
    "ends with \\",
    'back\\"slash',
    "two\nlines",
    "two\r\nlines",
    "\n\nblank lines\n\n",
    "lone\rreturn",
    "tab\tbed",
    "#1 Tea",
    ",",
    " ",
    "",
    "NA",
    "null",
    "Café",
    "Café",
    "\U0001f375 Matcha",
    "～ Wave",
    "\U0001f375" * 500,
    None,
)
ORDER_INTERVALS = (
    "7",
    "7.0",
    " 7.0 ",
    "0",
    "30",
    "0030",
    "12345",
    "30+",
    "2.5",
    "-1.0",
    "+3",
    "7,5",
    "1e3",
    "5.",
    ".5",
)
MISSING_ORDER_INTERVALS = (
    "NaN",
    " nan ",
    "",
    "  ",
    "7\n",
    "\t7",
    "Infinity",
    "٧",
    "1" * 16,
    None,
)
MALFORMED_NUMBERS = (
    "5.0",
    " 5",
    "5 ",
    "+5",
    "005",
    "-5",
    "5x",
    "n/a",
    "NA",
    "",
    "-",
    "1,3",
    "5\n",
    "٥",
)
BOUNDARY_NUMBERS = (
    str(INT_MAX),
    str(INT_MAX + 1),
    str(ID_MAX),
    str(ID_MAX + 1),
    str(ID_MIN),
    "0" * 30 + "7",
)

PRODUCT_IDS = (1, 1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, -3, 0, ID_MAX, ID_MIN)
ORDER_IDS = (*range(1, 140), -1, 0, 5_000_000_000, ID_MAX)

# The test session's time zone (New York) skips 02:00-03:00 on this date for daylight saving time.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
RUN_IDS = (
    "20250101",
    "20250101_120000",
    "20250102",
    "20250103_000000",
    "20250104",
    "20250105_235959",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "departments": generator.rows(14, generator.department),
        "products": generator.rows(45, generator.product),
        "grocery_orders": generator.rows(170, generator.order),
        "order_products": generator.rows(1300, generator.line),
        "checkouts": generator.rows(190, generator.checkout),
        "stock_counts": generator.rows(400, generator.stock_count),
        "restock_policies": [
            generator.policy(product_id)
            for product_id in (*sorted(set(PRODUCT_IDS) - {9}), 99)
        ],
        "restock_orders": [generator.purchase(restock_id) for restock_id in range(160)],
        "export_records": generator.export_records(),
        "bronze_records": generator.bronze_records(),
    }


def csv_record(cells, quote_all: bool = False) -> str:
    def format_cell(cell: str) -> str:
        needs_quotes = quote_all or any(char in cell for char in ',"\r\n')
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    return (
        ",".join(format_cell("" if cell is None else str(cell)) for cell in cells)
        or '""'
    )


class _EdgeCaseGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def rarely(self, default, *rare_values):
        return self.choice(rare_values) if self.random() < 0.1 else default

    def rows(self, count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 8)

    def day(self) -> date:
        return date(2025, 1, 20) + timedelta(days=self.randrange(90))

    def moment(self) -> datetime:
        timestamp = datetime.combine(self.day(), datetime.min.time()) + timedelta(
            minutes=self.one_of(0, 0, 20, 40, 600)
        )
        return self.rarely(
            timestamp,
            DST_GAP_TIMESTAMP,
            DST_GAP_TIMESTAMP + timedelta(hours=1),
            timestamp - timedelta(microseconds=1),
        )

    def department(self) -> tuple:
        return self.one_of(1, 2, 3, 4, 5, 6, 7, None), self.one_of(
            "dairy", "Dairy ", "tea, loose", "", "NA", None
        )

    def product(self) -> tuple:
        product_id = self.rarely(
            self.one_of(*PRODUCT_IDS[4:-5], 20, 21, 22, 23, 24, 25), None, ID_MAX
        )
        return (
            product_id,
            self.choice(EDGE_CASE_NAMES),
            self.one_of(1, 2, 3, None),
            self.one_of(1, 2, 3, 4, 5, 99, None),
        )

    def order(self) -> tuple:
        return (
            self.rarely(self.choice(ORDER_IDS), None),
            self.one_of(1, 1, 1, 2, 3, 4, 5, -1, ID_MAX, None),
            self.rarely("prior", "train", "test", "PRIOR", "prior ", "", None),
            self.rarely(
                self.randint(1, 12), 0, -2, 4096, 4097, 9000, INT_MAX, INT_MIN, None
            ),
            self.rarely(self.randint(0, 6), 7, -1, None),
            self.rarely(self.randint(0, 23), 24, -1, None),
            self.choice(ORDER_INTERVALS + MISSING_ORDER_INTERVALS),
        )

    def line(self) -> tuple:
        return (
            self.rarely(self.choice(ORDER_IDS[20:]), None, 777),
            self.rarely(self.choice(PRODUCT_IDS), None),
            self.rarely(self.randint(1, 6), 0, -1, INT_MAX, INT_MIN, None),
            self.rarely(self.randint(0, 1), None, None, 2, -1, 600, 999, -900),
        )

    def checkout(self) -> tuple:
        placed_at = self.moment()
        day = timedelta(hours=24)
        delay = self.one_of(
            timedelta(seconds=2),
            timedelta(seconds=2),
            day,
            day + timedelta(microseconds=1),
            -40 * day,
        )
        return self.choice(ORDER_IDS), self.rarely(placed_at, None), placed_at + delay

    def stock_count(self) -> tuple:
        counted_at = self.rarely(
            self.moment(), *[DST_GAP_TIMESTAMP] * 5, datetime(1969, 12, 31, 23, 30)
        )
        product_id = self.choice(PRODUCT_IDS[:-3])
        return (
            product_id,
            counted_at,
            self.rarely(self.one_of(0, 0, 1, 3, 9, 40), -2, INT_MAX, INT_MIN, None),
        )

    def policy(self, product_id: int) -> tuple:
        return (
            product_id,
            self.one_of(0, 1, 3, 7, 7, 14, -1, INT_MAX, None),
            self.one_of(0, 2, 5, 400, -4, INT_MAX, None),
            self.one_of(0.5, 0.9, 0.999999, 0.0, 1.0, 95.0, float("nan"), None),
            self.one_of(1, 6, 12, 0, -1, INT_MAX, None),
        )

    def purchase(self, restock_id: int) -> tuple:
        ordered_on = self.day()
        lead_time = timedelta(days=self.one_of(0, 1, 2, 3, 5, 8, 30, -2))
        received_on = self.rarely(ordered_on + lead_time, None, date(9999, 12, 31))
        units = self.one_of(6, 12, 24, 0, -5, None)
        product_id = self.choice(PRODUCT_IDS[:-6])
        supplier_id = self.one_of(1, 1, 2, 3, None)
        return (
            restock_id,
            product_id,
            supplier_id,
            ordered_on,
            received_on,
            units,
            self.rarely(units, None, INT_MAX),
        )

    def record(self, table_name: str) -> str:
        row_factory = {
            "departments": self.department,
            "products": self.product,
            "orders": self.order,
        }.get(table_name, self.line)
        cells = list(row_factory())
        if table_name in ("orders", "order_products") and cells[0] is not None:
            cells[0] %= 12
        corrupted = [
            self.rarely(cell, *MALFORMED_NUMBERS, *BOUNDARY_NUMBERS, "x" * 501)
            for cell in cells
        ]
        reshaped = self.rarely(
            corrupted,
            corrupted[:-1],
            corrupted[:1],
            [*corrupted, None],
            [*corrupted, "x" * 501],
            [" "],
            [""],
        )
        return csv_record(reshaped, quote_all=self.random() < 0.1)

    def export_records(self) -> list[tuple]:
        records = []
        for name, table in LAKE_TABLES.items():
            records.append(
                (
                    f"{name}.csv",
                    0,
                    csv_record(table.columns, quote_all=name == "orders"),
                )
            )
            record_numbers = [*self.sample(range(1, 200), 80), 250_000, 250_001, 10**12]
            records += [
                (f"{name}.csv", record_number, self.record(name))
                for record_number in record_numbers
            ]
        self.shuffle(records)
        return records

    def bronze_records(self) -> list[tuple]:
        records = []
        for name, table in LAKE_TABLES.items():
            record_pool = [self.record(name) for _ in range(24)]
            columns = table.columns
            uppercase_columns = [column.upper() for column in columns]
            header_variants = [
                uppercase_columns,
                columns[::-1],
                [*columns, "Extra", "extra"],
                columns[:1],
                [*columns, ""],
            ]
            for run_id in RUN_IDS:
                if name == "orders" and run_id in (RUN_IDS[2], RUN_IDS[-1]):
                    continue
                for file_number in self.sample((1, 2, 3, 5, 12345), self.randint(2, 3)):
                    header = csv_record(
                        self.choice(header_variants) if self.random() < 0.4 else columns
                    )
                    count = (
                        0
                        if (name, run_id) == ("products", RUN_IDS[3])
                        else self.one_of(0, 8, 12, 16)
                    )
                    texts = [header, *self.choices(record_pool, k=count)]
                    records += [
                        (name, run_id, file_number, record_number, self.moment(), text)
                        for record_number, text in enumerate(texts)
                    ]
        records += [
            ("../notes", RUN_IDS[-1], 1, record_number, DST_GAP_TIMESTAMP, text)
            for record_number, text in enumerate(("a,b", "1,2"))
        ]
        self.shuffle(records)
        return records
