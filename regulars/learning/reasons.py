"""Explain the forest's return predictions with per-feature contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.learning.forest import ReturnModel
from regulars.learning.trees import with_contributions
from regulars.operators.features import build_feature_array
from regulars.schema import CUSTOMER_COL


def prediction_reasons(
    model: ReturnModel, customers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top contributing features, with one row per customer and ``reason_rank``.

    Each split on a customer's decision path changes their return probability, and that change is
    attributed to the split's feature. A ``contribution`` is the mean attribution over all trees.
    A customer's contributions sum to their probability minus the mean over the training rows.
    """
    scored_df = model.predict(customers).select(
        CUSTOMER_COL,
        "return_probability",
        "prediction",
        build_feature_array(model.features).alias("inputs"),
    )
    feature_names_sql = ", ".join(f"'{name}'" for name in model.features)
    return (
        with_contributions(scored_df, model.forest)
        .select(
            "*",
            F.posexplode(_top_contributions("contributions", top_n)).alias(
                "position", "reason"
            ),
        )
        .selectExpr(
            CUSTOMER_COL,
            "return_probability",
            "prediction",
            "position + 1 AS reason_rank",
            f"array({feature_names_sql})[reason.slot] AS feature",
            "inputs[reason.slot] AS feature_value",
            "reason.contribution",
        )
    )


def _top_contributions(contributions_col: str, top_n: int) -> Column:
    """Return the ``top_n`` elements by magnitude with their indices; ties go to the lower index."""
    sort_key_expr = "(contribution, slot) -> struct(-abs(contribution) AS weakness, slot, contribution)"
    return F.expr(
        f"slice(sort_array(transform({contributions_col}, {sort_key_expr})), 1, {top_n})"
    )
