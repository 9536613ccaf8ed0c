"""Score rows by summing a forest's per-block votes. Each task receives a bounded number of nodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.learning.blocks import VOTE_SCALE, VECTOR_COL, TreeBlock, Forest
from regulars.learning.trees import block_votes
from regulars.operators.group_stats import aggregate
from regulars.session import run_in_parallel, get_max_parallel_jobs
from regulars.sources.folders import materialize, scratch_tables
from regulars.sources.tables import union_all

# Blocks share a scoring pass up to this many nodes, which take 28 MB as arrays.
NODES_PER_PASS = 1_000_000
# One pass can load its nodes while another is scoring.
_MAX_CONCURRENT_PASSES = 2
_ROW_ID_COL = "_scored_row"
_PREDICTION_EXPR = "int(return_probability > 0.5)"


def apply_forest(forest: Forest, vectors: DataFrame) -> DataFrame:
    """Replace the feature vector with ``return_probability`` and a 0/1 ``prediction``.

    A single-block forest is applied lazily, without a join. For larger forests, the input is
    materialized so each pass reads only the vectors, and the scores are joined back once.
    """
    if len(forest.blocks) == 1:
        return chances(forest, vectors)
    keyed_df = materialize(
        vectors.withColumn(_ROW_ID_COL, F.monotonically_increasing_id())
    )
    return (
        keyed_df.drop(VECTOR_COL)
        .join(chances(forest, keyed_df.select(_ROW_ID_COL, VECTOR_COL)), _ROW_ID_COL)
        .drop(_ROW_ID_COL)
    )


def chances(forest: Forest, keyed_df: DataFrame) -> DataFrame:
    """Score rows like :func:`apply_forest` when their non-vector columns form a narrow key.

    The vectors are recomputed on every pass rather than materialized.
    """
    n_trees = forest.size.n_trees
    if len(forest.blocks) == 1:
        return votes_to_probabilities(
            [compute_block_votes(forest.blocks[0].open(), keyed_df)], n_trees
        )
    with scratch_tables(keyed_df.sparkSession) as checkpoint:
        vote_dfs = _compute_votes_per_pass(
            _plan_scoring_passes(forest), keyed_df, checkpoint
        )
        return materialize(votes_to_probabilities(vote_dfs, n_trees))


def predict_staged_probabilities(
    forest: Forest, keyed_df: DataFrame, stages: Sequence[int]
) -> DataFrame:
    """Compute :func:`chances` at each increasing tree count in ``stages``, output as ``n_trees``.

    ``added_probability`` is the mean over the trees added since the previous stage. Every stage must
    end on a block boundary. Features may be passed as plain arrays to skip the vector conversion.
    """
    block_ends = [block.first_tree + block.n_trees for block in forest.blocks]
    if not stages or list(stages) != sorted(set(stages) & set(block_ends)):
        raise ValueError(
            f"stages must be rising tree counts out of {block_ends}, not {stages!r}"
        )
    sum_exprs = {
        f"upto_{size}": f"sum(if(last_tree <= {size}, _votes, 0))"
        for size in (0, *stages)
    }
    stage_exprs = (
        f"({size}, {_mean_vote_expr(f'upto_{size} - upto_{prev_size}', size - prev_size)},"
        f" {_mean_vote_expr(f'upto_{size}', size)})"
        for prev_size, size in pairwise((0, *stages))
    )
    key_cols = [name for name in keyed_df.columns if name != VECTOR_COL]
    with scratch_tables(keyed_df.sparkSession) as checkpoint:
        passes = _plan_scoring_passes(forest, stages)
        votes_df = union_all(
            pass_df.withColumn(
                "last_tree", F.lit(last_block.first_tree + last_block.n_trees)
            )
            for pass_df, (*_, last_block) in zip(
                _compute_votes_per_pass(passes, keyed_df, checkpoint),
                passes,
                strict=True,
            )
        )
        totals_df = materialize(aggregate(votes_df, key_cols, sum_exprs))
    aliases = "n_trees, added_probability, return_probability"
    staged_df = totals_df.selectExpr(
        *key_cols, f"inline(array({', '.join(stage_exprs)})) AS ({aliases})"
    )
    return staged_df.withColumn("prediction", F.expr(_PREDICTION_EXPR))


def compute_block_votes(
    model: RandomForestClassificationModel, vectors: DataFrame
) -> DataFrame:
    """Replace the feature vector with ``_votes``, the class 1 votes from one block's trees."""
    packed_df = vectors.select(VECTOR_COL, F.struct("*").alias("row"))
    votes = F.floor(vector_to_array("rawPrediction")[1] * VOTE_SCALE + 0.5)
    return (
        model.transform(packed_df)
        .select("row.*", votes.alias("_votes"))
        .drop(VECTOR_COL)
    )


def votes_to_probabilities(vote_dfs: Sequence[DataFrame], n_trees: int) -> DataFrame:
    """Average the :func:`compute_block_votes` results for the same rows over all blocks' trees."""
    totals_df, *other_dfs = vote_dfs
    if other_dfs:
        key_cols = totals_df.drop("_votes").columns
        totals_df = aggregate(union_all(vote_dfs), key_cols, {"_votes": "sum(_votes)"})
    scored_df = totals_df.withColumn(
        "return_probability", F.expr(_mean_vote_expr("_votes", n_trees))
    )
    return scored_df.withColumn("prediction", F.expr(_PREDICTION_EXPR)).drop("_votes")


def _plan_scoring_passes(
    forest: Forest, stages: Sequence[int] = ()
) -> list[list[TreeBlock]]:
    """Group consecutive blocks into scoring passes by node count. No pass crosses a stage boundary."""
    passes, node_budget = [], 0
    for block in forest.blocks:
        if block.nodes > node_budget or block.first_tree in stages:
            passes.append([])
            node_budget = NODES_PER_PASS
        passes[-1].append(block)
        node_budget -= block.nodes
    return passes


def _compute_votes_per_pass(
    passes: Sequence[Sequence[TreeBlock]],
    keyed_df: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    spark = keyed_df.sparkSession
    if isinstance(keyed_df.schema[VECTOR_COL].dataType, VectorUDT):
        keyed_df = keyed_df.withColumn(VECTOR_COL, vector_to_array(VECTOR_COL))

    def run_pass(blocks: Sequence[TreeBlock]) -> DataFrame:
        with block_votes(keyed_df, blocks) as votes_df:
            return checkpoint(votes_df)

    return run_in_parallel(
        spark,
        run_pass,
        passes,
        min(_MAX_CONCURRENT_PASSES, get_max_parallel_jobs(spark)),
    )


def _mean_vote_expr(votes_expr: str, n_trees: int) -> str:
    return f"({votes_expr}) / {n_trees * VOTE_SCALE}"
