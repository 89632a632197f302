"""Small edge-case tables that satisfy only their primary key and NOT NULL constraints.

All data is synthetic, including the deliberately corrupted CSV and JSON text. Values are drawn
from short lists so that ties, boundary values and orphaned foreign keys are common. Keys are
skewed: the first id of each kind accounts for a third of the rows.
"""

from datetime import datetime, timedelta
from itertools import count
from random import Random

from cartloom import schema

NAN, INF = float("nan"), float("inf")

CITIES = [
    *(
        "São Paulo",
        "sa\u0303o  paulo ",
        "SAO-PAULO",
        "sao paolo",
        "sao paol",
        "so paol",
    ),
    *("saopaulo", "Straße", "STRASSE", "Łódź", "Ærø", "œuf 31"),
    *("***", "", "a", "b", "ab", "ba", "🙂", "～"),
]
STATES = ["SP", "RJ", "sp", "S", ""]
POLES_AND_DATE_LINE = [(89.9, 0.0), (89.9, 180.0), (10.0, 179.9), (10.0, -179.9)]
CATEGORIES = ["toys", "Toys", "toys ", "books", "garden", "unknown", "other", "", None]
STATUSES = ["delivered"] * 8 + [
    "canceled",
    "unavailable",
    "shipped",
    "Delivered",
    "canceled ",
]
AMOUNTS = ["0", "0.01", "10.00", "10.00", "-10.00", "19.99", "99999999.99"]
MESSAGES = [
    None,
    None,
    "",
    " ",
    "NA",
    "Ótimo, ÓTIMO!",
    "otimo\nbom",
    'ruim \\ "ruim"',
    "Groß 10",
]
TIME_OFFSETS = [
    *(timedelta(days) for days in (0, 0, 1, 7, 30, 90, 91, -1, -90)),
    *(timedelta(days, microseconds=1) for days in (0, 1, 30)),
]
JSON_DOCUMENTS = [
    None,
    "{}",
    '{"mae": 1.5, "rmse": 2, "max_depth": 3}',
    ' { "rmse" : 2.0e0 , "mae" : -0.25, "learning_rate": 1E-2 } ',
    '{"mae": "1.5", "MAE": 7, "accuracy": 0.5, "max_depth": true}',
    '{"accuracy": 0.5, "folds": [1], "nested": {"mae": 0}, "a.b": 1, "": 2, "mae": null}',
    '{"mae": 1.5',
    '{"mae": 0.1} tail',
    '{"mae": 0.1}}',
    '[{"mae": 0.1}]',
    "7",
    "null",
    "",
]

# Valid and invalid CSV field values for each declared type.
FIELD_VALUES_BY_TYPE = {
    schema.TEXT: (
        [" b ", "c,d", 'e "f"', "g\nh", "i\r\nj", "k\\", "#", "é🙂", "NA "],
        ["NA", ""],
    ),
    schema.STATE: (["SP", "S", "RJ  ", " S", "é🙂"], ["SPX", " SP", "NA"]),
    schema.SMALLINT: (
        ["1", "1.0", "2", " 3 ", "+2.5", "-32768.4"],
        ["32767.5", "1,5", "x", " "],
    ),
    schema.INT: (
        ["01037", "2.0", "1e3", ".5", "5.", "0e99"],
        ["2147483648", "0x10", "1_0", "٣"],
    ),
    schema.DOUBLE: (
        ["-23.5", "1E-3", " 7", "1e-999"],
        ["inf", "1e999", "1d", "1\n", "-"],
    ),
    schema.MONEY: (
        ["10.005", "-10.005", "0.0049", "99999999.99"],
        ["99999999.995", "12,50"],
    ),
    schema.DATE: (
        ["2024-02-29", "2024-01-18 23:59:59"],
        ["2023-02-29", "2024", "18/01/2024"],
    ),
    schema.TIME: (
        ["2018-11-04 00:30:00", "2024-01-18", "1582-10-10 00:00:00"],
        ["2024-01-18 24:00:00", "2024-01-18 23:59:60", "0000-01-01", "2024-1-8"],
    ),
}

# Each table's first file is long and valid, providing the parent keys that later tables reference.
FILE_KINDS = [
    *("long", "sound", "sent twice", "lacks a column", "short records", "long records"),
    *("unknown name", "repeated name", "empty header", "two headers", "only a tab"),
    *["risky"] * 4,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    return {
        table.name: [dict(zip(table.columns, row, strict=True)) for row in rows]
        for table, rows in _TableGenerator(seed).all().items()
    }


class _TableGenerator(Random):
    def all(self) -> dict[schema.Table, list[tuple]]:
        orders = [self.order(f"o{index}") for index in range(200)]
        purchase_times = {order[0]: order[3] for order in orders}
        updates = list(map(self.update, range(150)))
        return {
            schema.CUSTOMERS: [
                (f"c{i}", self.some("u", 40), *self.place()) for i in range(60)
            ],
            schema.GEOLOCATION: [self.point() for _ in range(300)],
            schema.CATEGORIES: [("toys", "Toys"), ("books", None), ("", "")],
            schema.SELLERS: [(f"s{index}", *self.place()) for index in range(20)],
            schema.PRODUCTS: list(map(self.product, range(30))),
            schema.ORDERS: orders,
            schema.ITEMS: list(map(self.line, range(450))),
            schema.PAYMENTS: _deduplicate_by_key(map(self.payment, range(300))),
            schema.REVIEWS: _deduplicate_by_key(
                self.review(purchase_times) for _ in range(300)
            ),
            schema.ORDER_UPDATES: updates
            + self.choices(updates, k=30)
            + [updates[0]] * 40,
            schema.MODEL_RUNS: list(map(self.model_run, range(-5, 235, 3))),
            schema.CSV_RECORDS: _CsvFileGenerator(self.random()).all(),
        }

    def skewed(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def some(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.skewed(cardinality)}"

    def place(self) -> tuple:
        return self.skewed(16), self.choice(CITIES), self.choice(STATES)

    def moment(self) -> datetime:
        midnight = datetime(2018, 10, 1) + timedelta(self.randrange(130))
        return midnight - timedelta(microseconds=self.choice([0, 0, 1]))

    def after(self, timestamp: datetime) -> datetime:
        return timestamp + self.choice(TIME_OFFSETS)

    def point(self) -> tuple:
        prefix = self.skewed(14)
        lat, lng = (
            POLES_AND_DATE_LINE[prefix - 10]
            if prefix >= 10
            else (prefix**1.5 / 11, 0.0)
        )
        if prefix in (7, 8) and self.random() < 0.3:
            lat = NAN if prefix == 7 else INF
        lat = lat + self.choice([0, 1 / 64])
        lng = lng or self.choice([0.0, -0.0])
        return prefix, lat, lng, self.choice(CITIES), self.choice(STATES[:2])

    def product(self, index: int) -> tuple:
        counts = self.choices([None, 0, 1, 2, 2, 50], k=2)
        measurements = self.choices([None, 0.0, -0.0, -5.0, 250.5, NAN, INF], k=4)
        return f"p{index}", self.choice(CATEGORIES), *counts, None, *measurements

    def order(self, order_id: str) -> tuple:
        purchased_at = self.moment()
        status_times = [
            self.after(purchased_at) if self.random() < 2 / 3 else None
            for _ in range(3)
        ]
        estimated_date = self.after(purchased_at).date()
        return (
            order_id,
            self.some("c", 64),
            self.choice(STATUSES),
            purchased_at,
            *status_times,
            estimated_date,
        )

    def line(self, item_id: int) -> tuple:
        ids = self.some("o", 210), item_id, self.some("p", 33), self.some("s", 22)
        return *ids, self.moment(), *self.choices(AMOUNTS, k=2)

    def payment(self, index: int) -> tuple:
        key = self.some("o", 210), self.choice([1, 2, index])
        return (
            *key,
            self.choice(["card", "Card", ""]),
            self.choice([0, 12]),
            self.choice(AMOUNTS),
        )

    def review(self, purchase_times: dict[str, datetime]) -> tuple:
        review_skewed_key = self.some("o", 150), f"o{self.randrange(210)}"
        order_skewed_key = f"r{self.randrange(150)}", self.some("o", 210)
        review_id, order_id = self.choice([review_skewed_key, order_skewed_key])
        answered_at = self.after(purchase_times.get(order_id, self.moment()))
        content = self.choice([0, 1, 1, 2, 3, 4, 5, 5, 9, -3]), *self.choices(
            MESSAGES, k=2
        )
        if self.random() < 0.3:
            answered_at = datetime(2019, 1, 1)
            content = (1, None, "ruim")
        return review_id, order_id, *content, answered_at.date(), answered_at

    def update(self, update_id: int) -> tuple:
        changed_at = datetime(2019, 1, self.randint(1, 4))
        return (
            update_id,
            changed_at,
            self.after(changed_at),
            *self.order(f"o{self.skewed(30) * 8}"),
        )

    def model_run(self, run_id: int) -> tuple:
        return (
            run_id,
            self.some("m", 4),
            self.moment(),
            *self.choices(JSON_DOCUMENTS, k=2),
        )


class _CsvFileGenerator(Random):
    def all(self) -> list[tuple]:
        records = [("suppliers", "00", "supplier_id", "s1")]
        for table in schema.SOURCE_TABLES:
            self.serials = count()
            for file_index, kind in enumerate(FILE_KINDS):
                lines = self.file(table, kind)
                if kind == "two headers":
                    lines += self.file(table, kind)
                for suffix in ["", "_again"] if kind == "sent twice" else [""]:
                    file_name = f"{file_index:02} é+%20@={suffix}.csv"
                    records += [(table.name, file_name, *line) for line in lines]
        ids = sorted(self.sample(range(10**12), len(records)))
        rows = [
            (record_id, *record) for record_id, record in zip(ids, records, strict=True)
        ]
        return self.sample(rows, len(rows))

    def file(self, table: schema.Table, kind: str) -> list[tuple[str, str]]:
        """Generate one CSV file as (header, record text) pairs."""
        fields = self.sample(
            table.fields, len(table.fields) - (kind == "lacks a column")
        )
        columns = [field.name for field in fields]
        invalid_headers = {
            "unknown name": [*columns, "extra"],
            "repeated name": [*columns[:-1], columns[0]],
            "empty header": [""],
        }
        header = self.choice(["", "\ufeff"]) + self.line(
            invalid_headers.get(kind, columns)
        )
        lines = ["", "  "]
        for _ in range(20 if kind == "long" else 3):
            serial, error_rate = next(self.serials), 0.12 * (kind == "risky")
            values = [self.value(table, field, serial, error_rate) for field in fields]
            ragged_rows = {"short records": values[:-1], "long records": [*values, ""]}
            lines.append(
                "\t"
                if kind == "only a tab"
                else self.line(ragged_rows.get(kind, values))
            )
        return [(header, line) for line in self.sample(lines, len(lines))]

    def line(self, values: list[str]) -> str:
        def format_field(text: str) -> str:
            if self.random() < 0.2 or any(char in text for char in ',"\r\n'):
                return '"' + text.replace('"', '""') + '"'
            return text

        return ",".join(map(format_field, values))

    def value(
        self, table: schema.Table, field: schema.Field, serial: int, error_rate: float
    ) -> str:
        valid_values, invalid_values = FIELD_VALUES_BY_TYPE[field.kind]
        is_foreign_key = any(fk.column == field.name for fk in table.foreign_keys)
        is_id = field.kind == schema.TEXT and (
            is_foreign_key or field.name in table.key
        )
        if self.random() < error_rate:
            other_ids = [f"{field.name[0]}1", "new1", "new23", "new33", "new99"]
            return self.choice(invalid_values + other_ids if is_id else invalid_values)
        if is_id:
            return f"new{self.randrange(20) if is_foreign_key else serial}"
        if field.name in table.key:
            return self.choice([f"{serial}", f"{serial}.0"])
        if field.name == "review_score":
            # A mean score above 999.99 overflows the order fact table; that is tested separately.
            return self.choice(["1", "4.5", " 9 ", "-999"])
        return self.choice(
            valid_values if field.required else [*valid_values, "", "null", "#N/A"]
        )


def _deduplicate_by_key(rows) -> list[tuple]:
    return list({row[:2]: row for row in rows}.values())
