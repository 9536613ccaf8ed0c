"""Synthetic test data, much of it intentionally malformed."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from regulars.schema import (
    FEED_COLUMNS,
    LABEL_COL,
    LABEL_COLUMNS,
    ORDER_COLUMNS,
    PREDICTION_COLUMNS,
)

_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
SCHEMAS = {
    "food_orders": {"order_seq": "bigint", **ORDER_COLUMNS, "order_note": "string"},
    "return_labels": LABEL_COLUMNS,
    "order_feed": FEED_COLUMNS,
    "past_predictions": PREDICTION_COLUMNS,
    "order_file_lines": _LINE_COLUMNS,
    "label_file_lines": _LINE_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_IDS = [
    "",
    " ",
    " a",
    "a ",
    "a",
    "A",
    "007",
    "7",
    "1e5",
    "null",
    'q"x',
    "c,d",
    "#1",
    "\\",
    "é",
    "\U0001f35c",
    "\uffee",
]
FEED_START = datetime(2017, 3, 3, tzinfo=timezone.utc)
ORDER_HEADER = ",".join(ORDER_COLUMNS)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of input table ``table_name``; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def order(seq: int, customer: str | None, day: str | None, **overrides) -> dict:
    """Build a default successful order, with optional column overrides."""
    values = [
        customer,
        day and date.fromisoformat(day),
        12,
        0,
        0.0,
        1.0,
        10.0,
        1,
        1,
        1,
        1,
    ]
    return {
        "order_seq": seq,
        **dict(zip(ORDER_COLUMNS, values, strict=True)),
        **overrides,
    }


def message(
    message_id: int, offset_minutes: float, kind: str | None, payload: dict
) -> dict:
    sent_at = FEED_START + timedelta(minutes=offset_minutes)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        "message_kind": kind,
        **payload,
    }


def make_line_records(files: Mapping[str, list[str]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six tables with many nulls, ties, duplicates, edge-case IDs and one hot key."""
    rng = random.Random(seed)
    customers = [*EDGE_CASE_IDS, *(f"c{i}" for i in range(130))]

    def sample_customer_id() -> str | None:
        return "guest" if rng.random() < 0.33 else rng.choice([None, *customers])

    orders = [
        _make_edge_case_order(
            rng, 10 * seq - 500, sample_customer_id(), date(2015, 11, 1), 500
        )
        for seq in range(700)
    ]
    orders += [order(9_000 + i, "guest", "2016-06-01") for i in range(60)]
    orders += [
        order(9_100, None, "2014-12-31", is_failed=2),
        order(9_101, "undated", None),
        order(9_102, "only failed", "2016-05-31", is_failed=1),
        order(9_103, "late", "2017-03-02"),
        order(
            9_104,
            "rich",
            "2016-02-29",
            amount_paid=1e15,
            restaurant_id=2**62,
            city_id=-(2**63),
        ),
        {"order_seq": 2**62, "customer_id": "blank", "is_failed": 0},
    ]
    rng.shuffle(orders)
    labelled_ids = [
        *customers,
        *customers[::4],
        None,
        "guest",
        "undated",
        "only failed",
        "late",
        "blank",
        "stranger",
    ]
    labels = [
        {
            "customer_id": customer_id,
            LABEL_COL: rng.choice([0] * 10 + [1] * 5 + [None, -1]),
        }
        for customer_id in labelled_ids
    ]

    feed = []
    for i in range(400):
        kind = rng.choice(["new"] * 12 + ["fix"] * 4 + ["void"] * 2 + ["NEW", None])
        seq = (
            rng.choice(orders)["order_seq"]
            if rng.random() < 0.2
            else 20_000 + rng.randrange(200)
        )
        payload = (
            {"order_seq": seq}
            if kind == "void"
            else _make_edge_case_order(
                rng, seq, sample_customer_id(), date(2017, 1, 1), 150
            )
        )
        feed.append(
            message(
                rng.randrange(1000) * 1000 + i, 15 * rng.randrange(250), kind, payload
            )
        )
    feed += [
        message(-1, 5, "void", {"order_seq": 9_102}),
        message(-2, 5, "new", order(30_000, "before the origin", "2014-11-15")),
        *rng.sample(feed, 60),
    ]

    predictions = [
        {
            "prediction_id": i,
            "model_name": model,
            "scored_at": FEED_START + timedelta(hours=rng.randrange(72)),
            "customer_id": sample_customer_id(),
            "predicted_class": (
                0 if model == "never" else rng.choice([0, 1] * 8 + [None, -1])
            ),
            "score": rng.choice(
                [0.5] * 6
                + [round(rng.random(), 2)] * 10
                + [0.0, 1.0, None, math.nan, -1.0]
            ),
        }
        for i, model in enumerate(
            rng.choices(["main", "Main", "never", ""], [30, 10, 10, 1], k=500)
        )
    ]
    return {
        "food_orders": orders,
        "return_labels": labels,
        "order_feed": feed,
        "past_predictions": predictions,
        "order_file_lines": _make_edge_case_exports(rng, orders, list(ORDER_COLUMNS)),
        "label_file_lines": _make_edge_case_exports(rng, labels, list(LABEL_COLUMNS)),
    }


def _make_edge_case_order(
    rng: random.Random, seq: int, customer: str | None, start_date: date, num_days: int
) -> dict:
    edge_case_amounts = [math.nan, math.inf, -math.inf, -0.0, -2.5]
    values = {
        "order_date": start_date + timedelta(rng.randrange(num_days)),
        "order_hour": rng.randrange(-1, 25),
        "is_failed": rng.choice([0] * 14 + [1] * 5 + [2]),
        "voucher_amount": rng.choice([0.0] * 20 + [1 / 3, 1.5] * 4 + edge_case_amounts),
        "delivery_fee": rng.choice([0.0, 0.1, 0.2, 1.9] * 8 + edge_case_amounts),
        "amount_paid": rng.choice(
            [round(rng.uniform(1, 60), 2)] * 30 + [10.0] * 9 + edge_case_amounts
        ),
        "restaurant_id": rng.choice([7] * 12 + list(range(-3, 25))),
        "payment_id": rng.randrange(3),
        "city_id": rng.randrange(4),
        "platform_id": rng.randrange(1, 3),
    }
    non_null_values = {
        name: value for name, value in values.items() if rng.random() > 0.06
    }
    return {"order_seq": seq, "customer_id": customer, **non_null_values}


def _make_edge_case_exports(
    rng: random.Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    bad_values = [
        "2017-02-30",
        "0999-1-1",
        "1.2.2016",
        "1,5",
        " 1",
        "+1",
        "1.",
        "1.00",
        "\u0661",
        "9" * 19,
        "9" * 400,
    ]
    layouts = {
        "plain": (columns, False, ""),
        "quoted": (["note", *reversed(columns)], True, "\r"),
        "indexed": (["", *columns, columns[1]], False, "\r"),
        "short": (columns[1:], False, ""),
    }

    def format_field(value: object, quoted: bool) -> str:
        text = rng.choice(["", "NA", "NULL", "NaN"]) if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quoted or set(text) & set('",')
            else text
        )

    files = {
        "header only": [",".join(columns)],
        "broken header": ['"' + ",".join(columns), "x"],
    }
    for index, (file_name, (field_names, quoted, line_ending)) in enumerate(
        layouts.items()
    ):
        header = ",".join(format_field(column, quoted) for column in field_names)
        files[file_name] = ["\ufeff" * quoted + header + line_ending]
        for row in rows[index :: len(layouts)]:
            corrupted = (
                {rng.choice(field_names): rng.choice(bad_values)}
                if rng.random() < 0.2
                else {}
            )
            line = ",".join(
                format_field({**row, **corrupted}.get(column), quoted)
                for column in field_names
            )
            files[file_name].append(
                rng.choice(
                    [line] * 30 + ["", "\r", header, line + ",", line + '"', line[:9]]
                )
                + line_ending
            )
    return [
        *make_line_records(files),
        {"file_name": "headless", "line_no": 2, "line_text": "x"},
    ]
