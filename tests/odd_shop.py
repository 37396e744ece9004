"""Generate a small synthetic shop dataset in which nearly every value is an edge case.

IDs are sampled from narrow ranges, so rows often share a key or have an orphaned foreign key.
Only the invariants the jobs may rely on are guaranteed: required columns are non-null, primary
keys are unique, and log rows with the same sequence number or event ID are exact duplicates.
"""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.operators.feeds import FEEDS
from cartlake.schemas import ENTITIES, SHOP_TABLES, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
    "array<float>": pa.list_(pa.float32()),
}
TABLE_ROW_COUNTS = dict(zip(SHOP_TABLES, (6, 6, 30, 30, 60, 300, 120), strict=True))
NULLABLE_COLUMN_SUFFIXES = (
    "_date",
    "_embedding",
    "rating",
    "phone_number",
    "description",
    "total_amount",
    "_text",
)

TEXT_VALUES = [
    "",
    " ",
    "Ann",
    "ann",
    " Ann\t",
    "Ann\r",
    "Zoë",
    "𝔘ltra",
    "ﬀ",
    "NULL",
    'a,"b"',
    "5% \\ %s",
]
EMAIL_VALUES = [
    *(
        "",
        "a",
        "unknown@example.invalid",
        "a@b.example",
        "😀😀😀😀@b.example",
        "a b@c.example",
    ),
    *(
        "@b.example",
        "a@.example",
        "a@b.",
        "a@b@c.example",
        "a@..b",
        "a@b.example\n",
        "a.b@c",
    ),
]
VALUES_BY_COLUMN = {
    "email": EMAIL_VALUES,
    "contact_email": EMAIL_VALUES,
    "zipcode": [
        "",
        " ",
        "06052",
        "10000",
        "9999",
        "4711",
        "89999\r",
        "90000",
        "K1A",
        "１",
    ],
    "phone_number": ["", "12", "555-0100", "555-01😀0"],
    "quantity": [0, 1, 1, 2, -3, 2**31 - 1, -(2**31)],
    "rating": [0, 1, 2, 3, 4, 5, 5, 7, -1],
    "current_rating": [Decimal("0"), Decimal("4.25")],
    "product_description": [
        "",
        " ",
        "red kettle",
        "RED  Kettle!",
        "blue tent for two",
        "ゾルミ",
    ],
    "phrase": [
        "",
        "✓",
        "great but not good",
        "name BADGE",
        "the best",
        "red kettle",
        "tent",
    ],
    "decimal(10,2)": [
        Decimal(text) for text in ("0", "0.01", "19.99", "-5", "99999999.99")
    ],
    "date": [
        *(date(1, 1, 1), date(1582, 10, 10), date(2022, 12, 31), date(2024, 2, 29)),
        *(date(2025, 3, 15), date(2025, 3, 16), date(2025, 11, 30), date(9999, 12, 31)),
    ],
    "timestamp_ntz": [
        *(
            datetime(2026, 3, 7, 23, 59),
            datetime(2026, 3, 8),
            datetime(2026, 3, 8, 2, 30),
        ),
        *(
            datetime(2026, 3, 14, 12),
            datetime(2026, 3, 14, 12, 0, 0, 1),
            datetime(2027, 1, 1),
        ),
    ],
    "string": TEXT_VALUES,
}

INVALID_IDS = ["", "-1", "+1", "1.0", "x1", "１", "1 1", "9223372036854775808", "1e1"]
NUMBER_VALUES = [
    *(
        "1",
        "+3",
        "-0",
        "2.5",
        "19.995",
        "-0.005",
        "007",
        "99999999.994",
        "99999999.995",
    ),
    *("2147483648", "-2147483648", "", "$5", "1,249.00", ".5", "5.", "1e3", "NaN"),
]
DATE_VALUES = [
    *(
        "7-Mar-24",
        "07-MAR-69",
        "7-mar-70",
        "3/7/24",
        "2/29/00",
        "March 7, 2024",
        "may 31, 2024",
    ),
    *(
        "3-7-2024",
        "03/07/2024",
        "2024-3-7",
        "2024-02-30",
        "13/7/24",
        "3-7/2024",
        "7-Foo-24",
    ),
    *("Mar 7, 2024", "0000-01-01", "2024", "2024-03-07 10:00", "soon", ""),
]
RATING_VALUES = [
    "1",
    "5",
    "0",
    "6",
    "05",
    "-0",
    "-1",
    "+4",
    "4.0",
    "NULL",
    "",
    "9" * 45,
]

JSON_VALUES = [
    *(
        "{}",
        ' {"color": "moss"}\n',
        '{"color": "Moss"}',
        '{"Color": "teal"}',
        '{"color": 7}',
    ),
    *('{"color": [1, null, "teal"], "size_cm": {"w": 12}}', '{"color": [["moss"]]}'),
    *(
        '{"color": "te\\u0061l", "size_cm": {"w": "12"}}',
        '{"color": "moss", "size_cm": [1]}',
    ),
    *(
        '{"size_cm": {"w": 1.5e1}, "color": "teal", "d\\u00e9cor": null, "a.b": 1, "a.b": 2}',
    ),
    *('{"comm_channel": "sms"}', '{"comm_channel": 5}', '{"comm_channel": null}'),
    *(
        '{"color": "moss"} x',
        '{"color": "moss"}{}',
        "{'color': 'moss'}",
        '{"color": "moss"',
    ),
    *('{"color": "moss"}, "1"]', "[]", '[{"color": "moss"}]', "null", '"{}"', ""),
]


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's declared schema."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


class EdgeCaseShopGenerator:
    """Generate the input tables deterministically from a random seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        random_vectors = [
            [self._random.gauss(0, 1) for _ in range(64)] for _ in range(14)
        ]
        base_vector = random_vectors[0]
        self._vectors = [
            *random_vectors,
            *(
                [2 * x for x in base_vector],
                [-x for x in base_vector],
                [2.0**-9, 3e38, -1e-9, *base_vector[3:]],
            ),
            *([], [0.0] * 64, base_vector[:32]),
            *(
                [invalid_value, *base_vector[1:]]
                for invalid_value in (None, math.nan, math.inf)
            ),
        ]

    def tables(self) -> dict[str, list[dict]]:
        tables = {name: self._shop_table(name) for name in SHOP_TABLES}
        tables["feed_lines"] = self._feed_lines()
        tables["row_changes"] = self._with_repeats(
            [self._change(seq) for seq in range(500)]
        )
        tables["sync_queue"] = [self._queue_row(queue_id) for queue_id in range(200)]
        tables["app_log"] = self._with_repeats([self._log_entry(n) for n in range(900)])
        tables["search_requests"] = [
            self._request(request_id) for request_id in range(60)
        ]
        for rows in tables.values():
            self._random.shuffle(rows)
        return tables

    def _value(self, column: str, data_type: str, nullable: bool = True):
        if nullable and self._random.random() < 0.15:
            return None
        if data_type == "array<float>":
            return self._pick(self._vectors)
        if column.endswith("_id"):
            parent_table = next(
                name for name in SHOP_TABLES if next(iter(SHOP_TABLES[name])) == column
            )
            return self._pick(
                [0, self._random.randrange(-1, TABLE_ROW_COUNTS[parent_table] + 2)] * 2
                + [1]
            )
        return self._pick(VALUES_BY_COLUMN.get(column) or VALUES_BY_COLUMN[data_type])

    def _any_row(self, table: str, **overrides) -> dict:
        columns = TABLES[table].items()
        return {
            c: overrides[c] if c in overrides else self._value(c, data_type)
            for c, data_type in columns
        }

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 5)

    def _shop_table(self, name: str) -> list[dict]:
        primary_key, *non_key_columns = columns = SHOP_TABLES[name]
        rows = [
            {
                c: self._value(c, columns[c], c.endswith(NULLABLE_COLUMN_SUFFIXES))
                for c in non_key_columns
            }
            for _ in range(TABLE_ROW_COUNTS[name] * 5 // 6)
        ]
        return [
            {primary_key: row_id, **row}
            for row_id, row in enumerate(self._with_repeats(rows))
        ]

    def _change(self, seq: int) -> dict:
        entity = self._pick(ENTITIES)
        row = {
            "seq": 3 * seq - 30,
            "changed_at": self._pick(VALUES_BY_COLUMN["timestamp_ntz"]),
            "entity": self._pick([entity.name] * 15 + ["order"]),
            "op": self._pick("IIUUUUUDDX"),
            entity.key: self._value(entity.key, "bigint"),
        }
        for column in entity.logged:
            old, new = (
                self._value(column, SHOP_TABLES[entity.table][column]) for _ in range(2)
            )
            row |= {f"old_{column}": old, f"new_{column}": self._pick([old, old, new])}
        return row

    def _queue_row(self, queue_id: int) -> dict:
        return self._any_row(
            "sync_queue",
            queue_id=queue_id,
            entity=self._pick(["product", "customer", "review"] * 4 + ["Product"]),
            sync_status=self._pick(
                ["PENDING"] * 8 + ["pending", "COMPLETED", "FAILED", None]
            ),
        )

    def _log_entry(self, index: int) -> dict:
        elements = [f"{x:.8f}" for x in self._pick(self._vectors[:14])]
        first_element_choices = [elements[0]] * 8 + [
            " 1e-2 ",
            "7",
            "1e39",
            "nan",
            "null",
            '"1"',
            "+1",
            "1,2",
        ]
        vector_text = f"[{self._pick(first_element_choices)},{','.join(elements[1:])}]"
        payloads_by_action = {
            "set_specifications": JSON_VALUES,
            "set_preferences": JSON_VALUES,
            "set_embedding": [vector_text] * 8
            + [vector_text[:-1], f"{vector_text} x", "[]"],
        }
        action = self._pick(
            [
                *payloads_by_action,
                "set_quantity",
                "set_description",
                "Query",
                "Connect",
                "query",
            ]
            + ["view_product", "add_to_cart", "view_category"]
        )
        payload = self._pick([None, *payloads_by_action.get(action, TEXT_VALUES)])
        return self._any_row(
            "app_log", event_id=index**6 - 5, action=action, payload=payload
        )

    def _request(self, request_id: int) -> dict:
        targets = [
            "products",
            "reviews",
            "customers",
            "like_product",
            "like_customer",
            "other",
        ]
        return self._any_row(
            "search_requests", request_id=request_id, target=self._pick(targets)
        )

    def _field(self, name: str) -> str:
        if name.endswith("_id"):
            valid_ids = [str(self._random.randrange(25)), "007", "9223372036854775807"]
            text = self._pick(
                INVALID_IDS
                if self._random.random() < 0.1
                else [valid_ids[0]] * 6 + valid_ids
            )
        elif name in ("price", "quantity", "total_amount"):
            text = self._pick(NUMBER_VALUES + ["2"] * 20)
        elif name.endswith("_date"):
            text = self._pick(DATE_VALUES)
        else:
            long_texts = ["😀" * 10, "é" * 11, "x" * 101, "x" * 256]
            text = self._pick(
                RATING_VALUES if name == "rating" else TEXT_VALUES + long_texts
            )
        text = self._pick(["{}"] * 5 + [" {}\t"]).format(text)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    def _feed_lines(self) -> list[dict]:
        lines = []
        for feed in FEEDS:
            for file_index, header in enumerate(
                [[field.name for field in feed.fields], feed.columns]
            ):
                csv_lines = [",".join(header)]
                for _ in range(60):
                    fields = [self._field(name) for name in header] + ["surplus"]
                    field_count = self._pick(
                        [len(header)] * 12 + [0, len(header) - 1, len(fields)]
                    )
                    csv_lines.append(
                        ",".join(fields[:field_count]) + self._pick(["", "\r"])
                    )
                lines += [
                    {
                        "feed": feed.name,
                        "file_name": f"{file_index}.csv",
                        "line_no": n,
                        "line_text": t,
                    }
                    for n, t in enumerate(csv_lines, 1)
                ]
        return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
