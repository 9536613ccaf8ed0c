"""The wide customer feature table, which combines both status profiles for the model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.catalogue import (
    FEATURE_COLUMNS,
    MODEL_INPUTS,
    MISSING_DAYS_SENTINEL,
    PROFILE_FEATURES,
    RECENCY,
    TENURE,
    FeatureSettings,
)
from regulars.functions.dates import recency_days, tenure_days
from regulars.functions.formulas import to_select_exprs
from regulars.operators.group_stats import (
    select_first_per_group,
    unbounded_window_clause,
)
from regulars.operators.profiles import build_status_profiles
from regulars.schema import CUSTOMER_COL, STATUS_COL, STATUS_CODES


def customer_features(
    orders: DataFrame, settings: FeatureSettings, customers: DataFrame | None = None
) -> DataFrame:
    """Return the key and 80 feature columns for each customer with an order of known status.

    Pass a table of distinct ``customers`` to restrict the computation to them. Features that are
    not selected from the result are never computed.
    """
    return pivot_status_profiles(
        build_status_profiles(orders, settings, customers=customers), settings.as_of
    )


def pivot_status_profiles(profiles: DataFrame, as_of: date) -> DataFrame:
    """Pivot the output of :func:`build_status_profiles` to one row per customer.

    A missing status gets null dates, ``MISSING_DAYS_SENTINEL`` as recency and tenure, and 0
    elsewhere. The profiles are already partitioned by customer, so a window pairs them without a join.
    """
    window_clause = unbounded_window_clause([CUSTOMER_COL], STATUS_COL)
    # Where present, a customer's success profile sorts first and their failed profile last.
    pivot_exprs = {}
    for column in (STATUS_COL, *(feature.statistic for feature in PROFILE_FEATURES)):
        pivot_exprs |= {
            f"success_{column}": column,
            f"failed_{column}": f"last({column}) {window_clause}",
        }
    pivoted = select_first_per_group(profiles, [CUSTOMER_COL], STATUS_COL, pivot_exprs)

    feature_exprs = {}
    for status, code in STATUS_CODES.items():
        for feature in PROFILE_FEATURES:
            value = f"{status}_{feature.statistic}"
            default = "NULL" if feature.type == "date" else 0
            feature_exprs[feature.name(status)] = (
                f"if({status}_{STATUS_COL} = {code}, {value}, {default})"
            )
    return with_recency(
        pivoted.selectExpr(CUSTOMER_COL, *to_select_exprs(feature_exprs)), as_of
    )


def with_recency(features: DataFrame, as_of: date) -> DataFrame:
    """Derive recency and tenure from the four dates. No other feature depends on ``as_of``."""
    durations = {}
    for status in STATUS_CODES:
        first_col = f"first_{status}_order"
        last_col = f"last_{status}_order"
        durations[RECENCY.name(status)] = F.coalesce(
            recency_days(last_col, as_of), F.lit(MISSING_DAYS_SENTINEL)
        )
        durations[TENURE.name(status)] = F.coalesce(
            tenure_days(first_col, last_col), F.lit(MISSING_DAYS_SENTINEL)
        )
    return features.withColumns(durations).selectExpr(CUSTOMER_COL, *FEATURE_COLUMNS)


def recency_matches_as_of(features: DataFrame, as_of: date) -> bool:
    """Return whether every recency in ``features`` is measured from ``as_of``."""
    stale_flags = (
        recency_days(f"last_{s}_order", as_of) != F.col(RECENCY.name(s))
        for s in STATUS_CODES
    )
    return features.filter(F.greatest(*stale_flags)).isEmpty()


def to_feature_matrix(features: DataFrame) -> DataFrame:
    """Drop the four date columns, leaving the 76 model inputs and any key and label columns."""
    return features.drop(
        *(name for name in FEATURE_COLUMNS if name not in MODEL_INPUTS)
    )


def build_feature_array(feature_cols: Sequence[str] = MODEL_INPUTS) -> Column:
    """Combine the feature columns into one array of doubles."""
    cast_exprs = ", ".join(f"double(`{name}`)" for name in feature_cols)
    return F.expr(f"array({cast_exprs})")


def pack_features(features: DataFrame) -> DataFrame:
    """Pack each profile's integer and double features into two arrays for compact transport.

    ``<status>_integers`` and ``<status>_doubles`` keep the catalogue's order and take the position
    of their first source column. All other columns pass through.
    """
    array_by_feature = {
        feature.name(status): f"{status}_{suffix}"
        for status in STATUS_CODES
        for data_type, suffix in (("bigint", "integers"), ("double", "doubles"))
        for feature in PROFILE_FEATURES
        if feature.type == data_type
    }
    exprs = {}
    for column in features.columns:
        if column in array_by_feature:
            source_cols = (
                name
                for name, array in array_by_feature.items()
                if array == array_by_feature[column]
            )
            exprs[array_by_feature[column]] = f"array({', '.join(source_cols)})"
        else:
            exprs[column] = column
    return features.selectExpr(*to_select_exprs(exprs))
