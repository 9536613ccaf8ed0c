"""Mix sources to target weights with weighted fair queueing, using only built-in operators.

Each source is a queue of documents, reshuffled every epoch. A draw's virtual finish time is the
cumulative size drawn from its source divided by the source's weight. Sorting all draws by finish
time keeps the sources in proportion in every prefix of the mix, and redistributes the share of an
exhausted source to the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.documents import (
    document_key,
    join_decisions,
    key_by_document,
    deduplicate_documents,
    word_count,
)
from regulars.operators.running import with_running_totals
from regulars.operators.skew import join_lookup
from regulars.sources.folders import materialize

# Null-safe join and grouping key derived from the source name.
_SOURCE_KEY_EXPR = "coalesce(concat('=', source), 'none') AS queue"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix. Sizes are word counts.

    Attributes:
        docs: The input documents.
        keys: The ``document`` key of each input row.
        sizes: Each ``document`` with its ``size`` and its source's ``source_size`` and ``target``.
        draws: Each draw of a ``document``: its ``epoch``, ``finish`` time and 0-based ``position``.
    """

    docs: DataFrame
    keys: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's sizes, sampled word count (``taken``), ``copies`` and source."""
        return self.sizes.join(
            self.draws.groupBy("document").count(), "document", "left"
        ).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            (F.zeroifnull("count") * F.col("size")).alias("taken"),
            F.zeroifnull("count").alias("copies"),
            "document.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus in order, one row per draw, with only the columns of ``docs``.

        Use :func:`with_positions` to recover the order after writing the result.
        """
        unique_docs = deduplicate_documents(
            key_by_document(self.docs, "source"), self.keys
        )
        sampled = join_decisions(unique_docs, self.draws.select("document", "position"))
        # Positions are contiguous, so partition bounds are known without sampling the texts.
        num_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = F.expr(
            f"int(position DIV {self.draws.count() // num_partitions + 1})"
        )
        return (
            sampled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("position")
            .select("row.*")
        )


def with_positions(df: DataFrame) -> DataFrame:
    """Add or replace ``position``, each row's 0-based index in write order.

    Spark reads Parquet files in arbitrary order, but numbers them in the order it writes them.
    Rows that are not read directly from files are numbered in partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        part, row_index = metadata.file_path, metadata.row_index
    except AnalysisException:
        numbered = df.withColumn("position", F.monotonically_increasing_id())
        df = materialize(numbered)
        part, row_index = (
            F.shiftright("position", 33).cast("string"),
            F.col("position") % 2**33,
        )
    rows = df.select(
        part.alias("part"), row_index.alias("place"), F.struct("*").alias("row")
    )
    running_count = F.sum("count").over(Window.orderBy(F.length("part"), "part"))
    offsets = (
        rows.groupBy("part")
        .count()
        .select("part", (running_count - F.col("count")).alias("start"))
    )
    indexed_row = F.col("row").withField("position", F.col("start") + F.col("place"))
    return (
        join_lookup(rows, offsets, "part")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source", F.lit(1).alias("place")).distinct())
    ranked = with_running_totals(sources, [], [F.asc_nulls_last("source")], ["place"])
    weight = F.lit([float(value) for value in cycle])[
        F.col("place_before") % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget`` words, defaulting to the total word count of ``docs``.

    ``weights`` has a ``weight`` per ``source``. The budget is split by weight, with each target
    capped at ``max_epochs`` times the source's size and the excess redistributed. Documents are
    never truncated, and ties are broken by hash, so results do not depend on partitioning.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source
    without a positive finite weight has target 0. Rows are deduplicated on id, text and source,
    even when the id is null. Null and blank texts have size 0 and are never sampled. Empty input
    gives an empty mix. Other columns pass through to :meth:`MixPlan.documents` regardless of name.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("a mix needs at least one epoch and a budget of 0 or more")
    word_counts = docs.select(
        document_key("source"), F.expr(_SOURCE_KEY_EXPR), word_count().alias("size")
    )
    keys = materialize(word_counts)
    sizes = materialize(keys.distinct())
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    sizes = join_lookup(
        sizes, _compute_source_targets(sizes, weights, budget, max_epochs), "queue"
    )
    return MixPlan(
        docs, keys, sizes, _sample_documents(sizes, budget, max_epochs, seed)
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute ``source_size``, ``weight`` and ``target`` for each source queue."""
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    queue_weights = valid_weights.groupBy(F.expr(_SOURCE_KEY_EXPR)).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    queues = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    capacity = F.col("source_size") * max_epochs
    queues = materialize(
        queues.join(queue_weights, "queue", "left").withColumn("supply", capacity)
    )

    # Queues are exhausted in order of supply / weight. Assuming any prefix of them is exhausted
    # gives a lower bound on the time at which the budget is spent; the largest bound is exact.
    active = queues.filter("weight IS NOT NULL").withColumn(
        "dry_at", F.expr("supply / weight")
    )
    prefix_sums = with_running_totals(
        active, [], ["dry_at", "queue"], ["supply", "weight"]
    )
    bound_expr = (
        f"({budget} - supply_before) / greatest(weight_overall - weight_before, weight)"
    )
    end_time = prefix_sums.selectExpr(f"zeroifnull(max({bound_expr}))").first()[0]
    target = F.least(F.col("supply"), F.zeroifnull("weight") * end_time)
    return queues.select("queue", "source_size", "weight", target.alias("target"))


def _sample_documents(
    sizes: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Sample documents in order of virtual finish time, up to ``budget`` words.

    Both running totals are range-partitioned, so no task has to process a whole source or mix.
    """
    queued = (
        sizes.filter("size > 0 AND weight IS NOT NULL")
        .select("queue", "weight", "document", "size")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "document"))
    )
    queue_totals = with_running_totals(
        queued, ["queue"], ["epoch", "lot", "document"], ["size"]
    )
    finish_expr = "(size_before + size) / weight AS finish"
    draws = materialize(
        queue_totals.selectExpr(
            "document", "epoch", "lot", "size", "1 AS draw", finish_expr
        )
    )
    global_totals = with_running_totals(
        draws, [], ["finish", "lot", "document"], ["size", "draw"]
    )
    within_budget = global_totals.filter(F.col("size_before") + F.col("size") <= budget)
    return materialize(
        within_budget.selectExpr(
            "document", "epoch", "finish", "draw_before AS position"
        )
    )
