"""Exact, deterministic splits, folds and class balancing for tables with one row per customer.

``randomSplit`` and ``sampleBy`` give only approximate sizes and depend on the input partitioning.
These operators rank customers by a seeded hash of their id instead, so sizes are exact and task
retries and reruns give the same result. They read their input more than once, so materialize it
first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.group_stats import aggregate
from regulars.schema import CUSTOMER_COL, LABEL_COL

SAMPLERS = ("none", "oversampling", "undersampling")
DEFAULT_SEED = 42
DEFAULT_TRAIN_SIZE = 0.7


@dataclass(frozen=True)
class FoldScheme:
    """Settings for stratified k-fold cross-validation with ``repeats`` independent repetitions."""

    folds: int = 5
    repeats: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if self.folds < 2 or self.repeats < 1:
            raise ValueError("cross-validation needs at least two folds and one repeat")

    def splits(self) -> list[tuple[int, int]]:
        """Return all (repeat number, validation fold) pairs."""
        return [
            (repeat, fold)
            for repeat in range(self.repeats)
            for fold in range(self.folds)
        ]


def check_sampler(sampler: str) -> None:
    """Raise ``ValueError`` unless ``sampler`` is one of ``SAMPLERS``."""
    if sampler not in SAMPLERS:
        raise ValueError(
            f"unknown sampler {sampler!r}; choose from {', '.join(SAMPLERS)}"
        )


def check_train_size(train_size: float) -> None:
    """Raise ``ValueError`` unless ``train_size`` is strictly between 0 and 1."""
    if not 0 < train_size < 1:
        raise ValueError(f"train_size must lie between 0 and 1, not {train_size}")


def holdout_split(
    customers: DataFrame,
    train_size: float = DEFAULT_TRAIN_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``'train'`` for exactly floor(train_size * n) customers, else ``'test'``."""
    check_train_size(train_size)
    ranked = _with_random_rank(
        customers, f"{seed}:split", repeat=[], stratum=F.lit(True)
    )
    in_train = F.col("position") < F.floor(F.col("class_size") * float(train_size))
    split = F.when(in_train, "train").otherwise("test")
    return ranked.select(*customers.columns, split.alias("split"))


def draw(customers: DataFrame, sample_size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomly sample exactly ``sample_size`` customers, or all of them if there are fewer."""
    ranked = _with_random_rank(
        customers, f"{seed}:bound", repeat=[], stratum=F.lit(True)
    )
    return ranked.filter(F.col("position") < sample_size).select(*customers.columns)


def draw_nested_samples(
    customers: DataFrame, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ceil(pct * n / 100) of each class's n customers for each value in ``percents``.

    Each sample contains the smaller ones. Returns the sampled customers with the smallest ``pct``
    that includes them.
    """
    if not percents or not all(
        isinstance(pct, int) and 0 < pct <= 100 for pct in percents
    ):
        raise ValueError(
            f"percents must list whole numbers from 1 to 100, not {percents!r}"
        )
    ranked = _with_random_rank(
        customers, f"{seed}:nested", repeat=[], stratum=F.col(LABEL_COL) == 1
    )
    when_clauses = (
        f"WHEN position * 100 < {pct} * class_size THEN {pct}"
        for pct in sorted(percents)
    )
    sampled = ranked.selectExpr(
        *customers.columns, f"CASE {' '.join(when_clauses)} END AS pct"
    )
    return sampled.filter("pct IS NOT NULL")


def balance(customers: DataFrame, sampler: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``copies``, the number of times each customer appears after class balancing.

    Oversampling keeps all rows and resamples the minority class with replacement. Undersampling
    samples the majority class without replacement. Single-class input is not resampled.
    """
    ranked = _with_random_rank(
        customers, f"{seed}:sample", repeat=[], stratum=F.col(LABEL_COL) == 1
    )
    balanced = _with_copies(ranked, [], _TrainingSetExprs(1), sampler, seed)
    return balanced.selectExpr(*customers.columns, "copies[0] AS copies")


def replicate_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Replicate each row by the count in ``copies_col``, then drop that column."""
    replicas = F.explode(F.expr(f"array_repeat(true, int({copies_col}))"))
    return df.withColumn(copies_col, replicas).drop(copies_col)


def stratified_folds(
    customers: DataFrame, scheme: FoldScheme = FoldScheme()
) -> DataFrame:
    """Assign a ``fold`` per customer and ``repeat_no``, distributing each class evenly."""
    fold = (F.col("position") % scheme.folds).cast("int")
    return _rank_per_repeat(customers, scheme).select(
        *customers.columns, "repeat_no", fold.alias("fold")
    )


def compute_fold_copies(
    customers: DataFrame,
    sampler: str,
    scheme: FoldScheme = FoldScheme(),
    seed: int = DEFAULT_SEED,
    max_customers: int | None = None,
) -> DataFrame:
    """Return one row per customer and ``repeat_no``, with ``copies`` for each fold's training set.

    The element for the customer's validation fold (see :func:`stratified_folds`) is null. Only
    the training set is balanced, so oversampled copies never leak into validation.

    With ``max_customers``, each repeat is limited to a stratified random sample of that size.
    Sampled customers keep their folds, and balancing is applied within the sample.
    """
    ranked = _rank_per_repeat(customers, scheme)
    if max_customers is not None:
        ranked = _downsample_stratified(ranked, max_customers)
    balanced = _with_copies(
        ranked, ["repeat_no"], _TrainingSetExprs(scheme.folds), sampler, seed
    )
    return balanced.select("repeat_no", *customers.columns, "copies")


def fold_sets(
    customers: DataFrame,
    sampler: str,
    scheme: FoldScheme = FoldScheme(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Explode :func:`compute_fold_copies` by ``fold``, with a ``fold_role`` of fit or validate."""
    per_fold = compute_fold_copies(customers, sampler, scheme, seed).selectExpr(
        "*", "posexplode(copies) AS (fold, fitted)"
    )
    return per_fold.selectExpr(
        "repeat_no",
        "fold",
        *customers.columns,
        "if(fitted IS NULL, 'validate', 'fit') AS fold_role",
        "coalesce(fitted, 1) AS copies",
    )


@dataclass(frozen=True)
class _TrainingSetExprs:
    """SQL expression builders for ``count`` training sets that each hold out one fold.

    If ``count`` is 1, the set contains all rows. Folds are assigned round-robin by position, so
    the training sets need no separate ranking.
    """

    count: int

    def holds(self, fold: str | int) -> str:
        """Return a predicate for rows in the training set that excludes ``fold``."""
        return f"position % {self.count} != {fold}" if self.count > 1 else "true"

    def members_below(self, position: str, fold: str | int) -> str:
        """Return an expression counting the training rows before ``position``."""
        k = self.count
        return (
            f"({position} - ({position} + {k - 1} - {fold}) DIV {k})"
            if k > 1
            else position
        )

    def position_of(self, index: str, fold: str | int) -> str:
        """Return an expression for the position of the training row at zero-based ``index``."""
        k = self.count
        return (
            f"({index} + ({index} + {k - 1} - {fold}) DIV {k - 1})" if k > 1 else index
        )

    def surplus(self, fold: str | int) -> str:
        """Return a predicate for rows in excess of the other class's size in the training set."""
        other_class_size = self.members_below("other_size", fold)
        return f"{other_class_size} > 0 AND {self.members_below('position', fold)} >= {other_class_size}"


def _rank_per_repeat(customers: DataFrame, scheme: FoldScheme) -> DataFrame:
    repeated = customers.selectExpr(
        "*", f"explode(sequence(0, {scheme.repeats - 1})) AS repeat_no"
    )
    return _with_random_rank(
        repeated, f"{scheme.seed}:fold", ["repeat_no"], F.col(LABEL_COL) == 1
    )


def _downsample_stratified(ranked: DataFrame, sample_size: int) -> DataFrame:
    """Downsample proportionally to ``sample_size`` rows in total, keeping at least one per class."""
    positive_size = f"if(_stratum, class_size, other_size) * {sample_size} DIV (class_size + other_size)"
    target_size = f"if(_stratum, greatest({positive_size}, 1), {sample_size} - greatest({positive_size}, 1))"
    sizes = {
        "class_size": F.expr(f"least(class_size, {target_size})"),
        "other_size": F.expr(f"least(other_size, {sample_size} - {target_size})"),
    }
    stratified = ranked.withColumn("_stratum", F.col(LABEL_COL) == 1)
    return (
        stratified.withColumns(sizes).filter("position < class_size").drop("_stratum")
    )


def _with_random_rank(
    df: DataFrame, salt: str, repeat: Sequence[str], stratum: Column
) -> DataFrame:
    """Rank rows randomly within each boolean ``stratum``, independently for each ``repeat`` key.

    Adds a zero-based ``position`` and the sizes of the row's stratum (``class_size``) and the other
    one (``other_size``). The leading hash bits split each stratum into even blocks that are ranked
    in parallel. The broadcast table of block offsets scales with shuffle partitions, not rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = num_partitions.bit_length() + 3
    row_hash = F.xxhash64(F.lit(salt), *repeat, CUSTOMER_COL)
    hashed = df.withColumns(
        {
            "_stratum": stratum,
            "_lot": row_hash,
            "_block": F.shiftright(row_hash, 64 - block_bits),
        }
    )
    block_keys = [*repeat, "_stratum", "_block"]
    stratum_window = Window.partitionBy(*repeat, "_stratum")
    offsets = (
        hashed.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (
                F.sum("count").over(stratum_window.orderBy("_block")) - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(stratum_window).alias("class_size"),
            F.sum("count").over(Window.partitionBy(*repeat)).alias("_set_size"),
        )
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("_lot", CUSTOMER_COL)
    )
    return (
        hashed.withColumn("_place", rank_in_block)
        .join(F.broadcast(offsets), block_keys)
        .selectExpr(
            *df.columns,
            "_offset + _place - 1 AS position",
            "class_size",
            "_set_size - class_size AS other_size",
        )
    )


def _with_copies(
    ranked: DataFrame,
    repeat: Sequence[str],
    training_sets: _TrainingSetExprs,
    sampler: str,
    seed: int,
) -> DataFrame:
    """Add ``copies``, an array of counts per training set, null where the row is held out.

    Each excess majority-class row is either dropped (undersampling) or generates one draw from the
    minority class (oversampling), so draws run in parallel on the partitions holding those rows.
    """
    check_sampler(sampler)
    if sampler == "oversampling":
        join_keys = [*repeat, LABEL_COL, "position"]
        ranked = ranked.join(
            _count_oversampling_draws(ranked, repeat, training_sets, seed),
            join_keys,
            "left",
        )

    def build_copies_expr(fold: int) -> str:
        count_exprs = {
            "none": "1L",
            "oversampling": f"1 + coalesce(_draws_{fold}, 0)",
            "undersampling": f"if({training_sets.surplus(fold)}, 0L, 1L)",
        }
        return f"if({training_sets.holds(fold)}, {count_exprs[sampler]}, NULL)"

    return ranked.selectExpr(
        "*",
        f"array({', '.join(map(build_copies_expr, range(training_sets.count)))}) AS copies",
    )


def _count_oversampling_draws(
    ranked: DataFrame,
    repeat: Sequence[str],
    training_sets: _TrainingSetExprs,
    seed: int,
) -> DataFrame:
    """Count draws per training set for each minority-class customer sampled at least once."""
    hash_args = ", ".join([f"'{seed}:draw'", *repeat, "_fold", "position"])
    sampled_index = f"pmod(xxhash64({hash_args}), {training_sets.members_below('other_size', '_fold')})"
    draws = (
        ranked.selectExpr(
            "*", f"explode(sequence(0, {training_sets.count - 1})) AS _fold"
        )
        .filter(f"{training_sets.holds('_fold')} AND {training_sets.surplus('_fold')}")
        .selectExpr(
            *repeat,
            "_fold",
            f"1 - {LABEL_COL} AS {LABEL_COL}",
            f"{sampled_index} AS member",
        )
        .withColumn("position", F.expr(training_sets.position_of("member", "_fold")))
    )
    count_aggs = {
        f"_draws_{fold}": f"count_if(_fold = {fold})"
        for fold in range(training_sets.count)
    }
    return aggregate(draws, [*repeat, LABEL_COL, "position"], count_aggs)
