"""Training, scoring and persistence for the random forest that predicts which customers return."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS, FeatureSettings
from regulars.learning.blocks import (
    VECTOR_COL,
    TreeBlock,
    TrainingSet,
    Forest,
    fit_forest,
)
from regulars.learning.recipe import ForestSize, Recipe
from regulars.learning.votes import apply_forest, chances
from regulars.operators.features import build_feature_array
from regulars.operators.key_filter import split_by_bloom_filter
from regulars.operators.sampling import balance, draw, replicate_rows
from regulars.schema import CUSTOMER_COL, LABEL_COL, require_columns
from regulars.sources.folders import checkpointed, scratch_tables
from regulars.sources.outputs import ModelVersions
from regulars.sources.tables import create_small_table

# Similar customers follow the same tree branches, so sorting them together improves memory
# locality and makes training about a third faster.
_SIMILARITY_ORDER = ("number_of_success_order", "days_since_last_success_order")


@dataclass(frozen=True)
class ReturnModel:
    """A fitted forest with the feature order and settings needed to rebuild its input.

    ``lineage`` is the :func:`fingerprint` of the training data and settings, which must match when
    more trees are added.
    """

    forest: Forest
    features: Sequence[str] = MODEL_INPUTS
    settings: FeatureSettings | None = None
    recipe: Recipe = Recipe()
    lineage: str | None = None

    def vectors(self, customers: DataFrame) -> DataFrame:
        """Add the feature vector column, assembled from the feature columns."""
        require_columns(customers, self.features, "the table to score")
        return customers.withColumn(
            VECTOR_COL, array_to_vector(build_feature_array(self.features))
        )

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add ``return_probability`` and a 0/1 ``prediction`` to rows with the feature columns."""
        return apply_forest(self.forest, self.vectors(customers))

    def score(self, customers: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Predict for one row per customer, keeping only the id and ``passthrough_cols``.

        Unlike :meth:`predict`, this sums the blocks' votes by customer and needs no join. Only the
        vectors and those columns are materialised, and only until all blocks have been applied.
        """
        inputs = self.vectors(customers).select(
            CUSTOMER_COL, *passthrough_cols, VECTOR_COL
        )
        if len(self.forest.blocks) == 1:
            return chances(self.forest, inputs)
        with scratch_tables(customers.sparkSession) as write_scratch:
            return chances(self.forest, write_scratch(inputs))

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return (feature, impurity importance) pairs by descending importance, then by name."""
        importances = zip(self.features, self.forest.importances(), strict=True)
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def importances(self, spark: SparkSession, top: int | None = None) -> DataFrame:
        """Return :meth:`ranked_features` as a DataFrame, optionally limited to ``top`` rows."""
        rows = (
            (*pair, rank)
            for rank, pair in enumerate(self.ranked_features()[:top], start=1)
        )
        return create_small_table(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, versions: ModelVersions, live: bool = True) -> int:
        """Save the model as a new version, live by default, and return the version number.

        Blocks already in the model directory are reused, and the rest are copied one at a time.
        Block paths are relative, so the whole directory can be relocated.
        """
        if self.settings is None:
            raise ValueError(
                "a model can only be saved with the settings of its features"
            )
        model_dir, block_entries = f"{versions.path}/", []
        manifest = {
            "features": list(self.features),
            "settings": self.settings.to_json(),
            "recipe": asdict(self.recipe),
            "lineage": self.lineage,
            **self.forest.size._asdict(),
            "fit_rows": self.forest.fit_rows,
            "blocks": block_entries,
        }

        def write_blocks(folder: str) -> None:
            for block in self.forest.blocks:
                path = block.path or ""
                if not path.startswith(model_dir):
                    path = f"{folder}/trees-from-{block.first_tree}"
                    block.open().save(path)
                block_entries.append(
                    block.facts() | {"path": path.removeprefix(model_dir)}
                )

        return versions.add(manifest, write_blocks, live)

    @classmethod
    def load(cls, versions: ModelVersions, number: int | None = None) -> ReturnModel:
        """Load a saved version, by default the live one; raise ``FileNotFoundError`` if missing."""
        version = versions.find(number)
        manifest = versions.manifest(version)
        if "blocks" in manifest:
            forest = _forest_from_manifest(manifest, versions.path)
        else:
            mllib_model = RandomForestClassificationModel.load(
                f"{version.folder}/forest"
            )
            forest = Forest(
                mllib_model.getMaxDepth(), (TreeBlock.holding(mllib_model),)
            )
        settings = FeatureSettings.from_json(manifest["settings"])
        recipe = Recipe(**manifest.get("recipe", {}))
        return cls(
            forest,
            tuple(manifest["features"]),
            settings,
            recipe,
            manifest.get("lineage"),
        )


def fit_balanced(
    train: DataFrame,
    size: ForestSize = ForestSize(),
    recipe: Recipe = Recipe(),
    settings: FeatureSettings | None = None,
    features: Sequence[str] = MODEL_INPUTS,
) -> ReturnModel:
    """Balance the classes of ``train`` and fit a forest. The model itself never resamples."""
    forest = fit_forest(
        build_balanced_training_set(train, recipe, features), size, recipe
    )
    return ReturnModel(forest, features, settings, recipe)


def build_balanced_training_set(
    train: DataFrame, recipe: Recipe, features: Sequence[str] = MODEL_INPUTS
) -> TrainingSet:
    """Build a training set from ``train``, resampling customers to balance the classes."""
    require_columns(train, [CUSTOMER_COL, LABEL_COL, *features], "the training table")
    copies, n_customers = compute_sample_copies(train, recipe)
    vectors = checkpoint_training_vectors(
        train, copies.filter("copies > 0"), recipe.partitions(n_customers), features
    )
    return TrainingSet(replicate_rows(vectors), n_customers, len(features))


def compute_sample_copies(train: DataFrame, recipe: Recipe) -> tuple[DataFrame, int]:
    """Return each sampled customer's ``copies`` after class balancing, and the customer count."""
    n_customers = sum(get_class_counts(train).values())
    sample = train.select(CUSTOMER_COL, LABEL_COL)
    if recipe.fitted(n_customers) < n_customers:
        n_customers = recipe.max_customers
        sample = draw(sample, recipe.max_customers, recipe.seed)
    return balance(sample, recipe.sampler, recipe.seed).drop(LABEL_COL), n_customers


def get_class_counts(train: DataFrame) -> dict[int, int]:
    """Return the number of customers per label.

    Raises ``ValueError`` for invalid labels, null or duplicate customer ids within a class, or a
    missing class.
    """
    valid_label = F.when(F.col(LABEL_COL).isin(0, 1), F.col(LABEL_COL))
    counts = (
        train.groupBy(valid_label)
        .agg(F.count("*"), F.count_distinct(CUSTOMER_COL))
        .collect()
    )
    class_counts = {label: n_rows for label, n_rows, _ in counts}
    if None in class_counts:
        raise ValueError("every training row needs a label of 0 or 1")
    if any(n_rows != n_customers for _, n_rows, n_customers in counts):
        raise ValueError("every training row needs a customer of its own")
    if len(class_counts) < 2:
        raise ValueError("training needs both returning and lost customers")
    return class_counts


def checkpoint_training_vectors(
    train: DataFrame,
    sample: DataFrame,
    n_partitions: int,
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Checkpoint the vectors and labels of the customers in ``sample`` in a deterministic order.

    MLlib runs one job per tree level. Unlike caching, checkpointing truncates the lineage that each
    job would carry, and leaves the heap free for the trees. The features are shuffled only once,
    directly into their final partitions, where they are joined to ``sample``.
    """
    sort_cols = [name for name in _SIMILARITY_ORDER if name in features]
    df = train.select(
        CUSTOMER_COL,
        LABEL_COL,
        *sort_cols,
        build_feature_array(features).alias(VECTOR_COL),
    )
    with scratch_tables(train.sparkSession) as write_scratch:
        sample = write_scratch(sample)
        if sample.count() < train.count():
            df, _ = split_by_bloom_filter(df, sample, CUSTOMER_COL)
        # Convert after the shuffle so the join does not reshuffle both sides into more partitions.
        df = df.repartition(n_partitions, CUSTOMER_COL).withColumn(
            VECTOR_COL, array_to_vector(VECTOR_COL)
        )
        return checkpointed(
            join_vectors(df, sample.repartition(n_partitions, CUSTOMER_COL))
            .sortWithinPartitions(*sort_cols, CUSTOMER_COL)
            .select(*sample.columns, LABEL_COL, VECTOR_COL)
        )


def join_vectors(vectors: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join feature vectors to ``attributes`` on the customer id, using a sort-merge join.

    Spark estimates an array's size as that of one element. Without the hint, it would mistake
    hundreds of megabytes of features for a small table and collect them on the driver to broadcast.
    """
    return vectors.hint("merge").join(attributes, CUSTOMER_COL)


def fingerprint(train: DataFrame, settings: list) -> str:
    """Return a hash of the training data and settings that is independent of row order."""
    row_hash = f"xxhash64({', '.join([CUSTOMER_COL, LABEL_COL, *MODEL_INPUTS])})"
    checksum = train.selectExpr("count(*)", f"bit_xor({row_hash})").first()
    return hashlib.sha256(json.dumps([*checksum, *settings]).encode()).hexdigest()[:32]


def _forest_from_manifest(manifest: dict, model_dir: str) -> Forest:
    blocks = [
        TreeBlock(**entry | {"path": f"{model_dir}/{entry['path']}"})
        for entry in manifest["blocks"]
    ]
    if len(blocks) == 1:
        blocks = [replace(blocks[0], held=blocks[0].open())]
    return Forest(manifest["max_depth"], tuple(blocks), manifest["fit_rows"])
