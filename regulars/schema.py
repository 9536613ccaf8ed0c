"""Column names and types of the library's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

CUSTOMER_COL = "customer_id"
STATUS_COL = "is_failed"
LABEL_COL = "is_returning_customer"

STATUS_CODES = {"success": 0, "failed": 1}
MONEY_COLUMNS = ("voucher_amount", "delivery_fee", "amount_paid")
CATEGORY_COLUMNS = ("restaurant_id", "payment_id", "city_id", "platform_id")

ORDER_COLUMNS = {
    CUSTOMER_COL: "string",
    "order_date": "date",
    "order_hour": "int",
    STATUS_COL: "int",
    **dict.fromkeys(MONEY_COLUMNS, "double"),
    **dict.fromkeys(CATEGORY_COLUMNS, "bigint"),
}
LABEL_COLUMNS = {CUSTOMER_COL: "string", LABEL_COL: "int"}
FEED_COLUMNS = {
    "message_id": "bigint",
    "sent_at": "timestamp",
    "message_kind": "string",
    "order_seq": "bigint",
    **ORDER_COLUMNS,
}
PREDICTION_COLUMNS = {
    "prediction_id": "bigint",
    "model_name": "string",
    "scored_at": "timestamp",
    CUSTOMER_COL: "string",
    "predicted_class": "int",
    "score": "double",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render a name-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [name for name in names if name not in actual_columns]
    if missing:
        raise ValueError(f"{description} lacks these columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], description: str
) -> DataFrame:
    """Check that ``columns`` exist and cast mismatched types. Extra columns pass through."""
    require_columns(df, columns, description)
    actual_types = dict(df.dtypes)
    casts = {
        name: df[name].cast(dtype)
        for name, dtype in columns.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df
