"""Ingestion, audit and incremental update queries in plain DuckDB SQL."""

from __future__ import annotations

from collections.abc import Mapping

from regulars.plans.features_sql import (
    CUSTOMER_ORDERS,
    finite_or_null,
    packed_features_sql,
    valid_labels_sql,
    wide_features_sql,
)
from regulars.schema import LABEL_COLUMNS, MONEY_COLUMNS, ORDER_COLUMNS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_VALUE_PATTERNS = {
    "date": "[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}",
    "int": r"-?[0-9]+(\.0)?",
    "bigint": r"-?[0-9]+(\.0)?",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}
_ORDER_COLUMNS = ", ".join(ORDER_COLUMNS)


def _parsed_lines_sql(table: str, schema: Mapping[str, str]) -> str:
    """Build a subquery parsing each CSV data line into typed values and a validation outcome."""

    def build_invalid_predicate(*dtypes: str) -> str:
        predicates = (
            f"""{name} IS NOT NULL AND NOT (regexp_full_match({name}, '{_VALUE_PATTERNS[dtype]}')
                AND coalesce(isfinite(try_cast({name} AS {dtype})), false))"""
            for name, dtype in schema.items()
            if dtype in dtypes
        )
        return " OR ".join(predicates) or "false"

    string_columns = ", ".join(
        f"if({field} IN ('', 'NA', 'NULL', 'NaN'), NULL, {field}) AS {name}"
        for name in schema
        for field in [f"fields[list_position(names, '{name}')]"]
    )
    typed_columns = ", ".join(
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return rf"""(
        WITH lines AS (
            SELECT file_name, line_no, body, if(
                regexp_full_match(body || ',', '(?:{_CSV_FIELD_PATTERN})+'),
                [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                 FOR field IN regexp_extract_all(body || ',', '{_CSV_FIELD_PATTERN}', 1)],
                NULL) AS fields
            FROM (
                SELECT *, regexp_replace(
                    if(line_no = 1 AND unicode(line_text) = 65279, line_text[2:], line_text),
                    '\r$', '') AS body
                FROM {table})
        ), headers AS (
            SELECT file_name, fields AS names FROM lines
            WHERE line_no = 1 AND list_has_all(fields, {list(schema)})
        )
        SELECT file_name, CASE
            WHEN names IS NULL THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'bad_shape'
            WHEN {build_invalid_predicate("date")} THEN 'bad_date'
            WHEN {build_invalid_predicate("int", "bigint", "double")} THEN 'bad_number'
            ELSE 'accepted' END AS outcome, {typed_columns}
        FROM (
            SELECT file_name, names, fields, {string_columns}
            FROM lines LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND body <> ''))"""


_ORDER_LINES = _parsed_lines_sql("order_file_lines", ORDER_COLUMNS)
_LABEL_LINES = _parsed_lines_sql("label_file_lines", LABEL_COLUMNS)

LOAD_ORDER_FILES = (
    f"SELECT * EXCLUDE (outcome) FROM {_ORDER_LINES} WHERE outcome = 'accepted'"
)
LOAD_LABEL_FILES = (
    f"SELECT * EXCLUDE (outcome) FROM {_LABEL_LINES} WHERE outcome = 'accepted'"
)

ORDER_FILE_REPORT = f"""
    SELECT file_name, count(outcome) AS data_lines,
           count(*) FILTER (outcome = 'bad_header') AS bad_header,
           count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
           count(*) FILTER (outcome = 'bad_date') AS bad_date,
           count(*) FILTER (outcome = 'bad_number') AS bad_number,
           count(*) FILTER (outcome = 'accepted') AS accepted
    FROM (SELECT DISTINCT file_name FROM order_file_lines)
    LEFT JOIN {_ORDER_LINES} USING (file_name) GROUP BY file_name"""

LABELLED_FEATURES_FROM_FILES = f"""
    WITH loaded AS MATERIALIZED ({LOAD_ORDER_FILES})
    FROM ({packed_features_sql(wide_features_sql("loaded"), dates=False)})
    LEFT JOIN {valid_labels_sql(f"({LOAD_LABEL_FILES})")} USING (customer_id)"""

_QUALITY_CHECKS = {
    **{f"null_{column}": f"{column} IS NULL" for column in ORDER_COLUMNS},
    "blank_customer_id": "customer_id = '' OR customer_id LIKE ' %' OR customer_id LIKE '% '",
    "bad_hour": "order_hour < 0 OR order_hour > 23",
    "bad_status": "is_failed NOT IN (0, 1)",
    "non_finite_money": " OR ".join(
        f"NOT isfinite({column})" for column in MONEY_COLUMNS
    ),
    "negative_money": " OR ".join(
        f"{finite_or_null(column)} < 0" for column in MONEY_COLUMNS
    ),
    "after_as_of": "order_date > DATE '2017-02-28'",
    "logged_late": "order_date < latest_so_far",
}

ORDER_LOG_AUDIT = """
    WITH log AS (
        SELECT *, max(order_date) OVER (ORDER BY order_seq) AS latest_so_far FROM food_orders
    )""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) FILTER ({predicate}) AS bad_rows, count(*) AS total_rows
    FROM log""" for name, predicate in _QUALITY_CHECKS.items()
)

LABEL_AUDIT = f"""
    FROM (
        SELECT customer_id, CASE
                   WHEN count(ordered) = 0 THEN 'no_orders'
                   WHEN count(labelled) = 0 THEN 'no_label'
                   WHEN count(label) = 0 THEN 'unusable'
                   WHEN count(DISTINCT label) = 2 THEN 'conflict'
                   WHEN count(labelled) > 1 THEN 'repeated' END AS problem,
               count(ordered) AS order_rows, count(labelled) AS label_rows
        FROM (
            SELECT customer_id, true AS ordered FROM {CUSTOMER_ORDERS}
            UNION ALL BY NAME
            SELECT customer_id, true AS labelled,
                   if(is_returning_customer IN (0, 1), is_returning_customer, NULL) AS label
            FROM return_labels WHERE customer_id IS NOT NULL
        ) GROUP BY customer_id
    ) WHERE problem IS NOT NULL"""

REPEATED_ORDERS = f"""
    SELECT min(order_seq) AS first_order_seq, max(order_seq) AS last_order_seq,
           customer_id, order_date, count(*) AS copies
    FROM food_orders GROUP BY {_ORDER_COLUMNS} HAVING count(*) > 1"""

MERGED_ORDERS = f"""
    WITH winners AS (
        FROM order_feed WHERE message_kind IN ('new', 'fix', 'void')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_seq ORDER BY sent_at DESC, message_id DESC)
    )
    SELECT order_seq, {_ORDER_COLUMNS}, 'log' AS origin
    FROM food_orders ANTI JOIN winners USING (order_seq)
    UNION ALL
    SELECT order_seq, {_ORDER_COLUMNS},
           if(order_seq IN (SELECT order_seq FROM food_orders), 'updated', 'inserted')
    FROM winners WHERE message_kind <> 'void'"""

REFRESHED_FEATURES = f"""
    WITH merged AS MATERIALIZED ({MERGED_ORDERS})
    {packed_features_sql(wide_features_sql("merged", "2017-05-31", first_month_of="food_orders"))}"""
