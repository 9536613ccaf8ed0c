"""A ``pyspark.ml`` estimator for the forest, and a model export that needs only Spark to score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS
from regulars.learning import heap
from regulars.learning.blocks import BYTES_PER_NODE
from regulars.learning.forest import ReturnModel, fit_balanced
from regulars.learning.recipe import ForestSize, Recipe, build_forest_grid
from regulars.schema import CUSTOMER_COL, LABEL_COL, require_columns
from regulars.sources.folders import scratch_tables

_INPUT_COL = "_forest_input"
_VOTES_COL_TEMPLATE = "_forest_votes_{}"
# Maps estimator parameters to Recipe fields.
_RECIPE_FIELDS = {
    "sampler": "sampler",
    "seed": "seed",
    "maxBins": "max_bins",
    "maxCustomers": "max_customers",
    "minLeafRows": "min_leaf_rows",
    "blockTrees": "block_trees",
}


def _make_param(
    name: str, doc: str, converter: Callable = TypeConverters.toInt
) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class BalancedForest(
    Estimator[PipelineModel],
    HasInputCols,
    HasLabelCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """An estimator that selects ``inputCols``, balances the classes and fits a random forest.

    It expects one row per ``keyCol`` with a 0/1 ``labelCol``, and works in a ``Pipeline`` or a
    ``CrossValidator``. Balancing happens during the fit, so it never affects validation rows, and
    the fitted model, built by :func:`to_pipeline_model`, has no resampling stage. Given the same
    settings, it produces the same trees as the training job.
    """

    keyCol = _make_param(
        "keyCol", "the column that seeds a row's draws", TypeConverters.toString
    )
    sampler = _make_param(
        "sampler", "none, oversampling or undersampling", TypeConverters.toString
    )
    maxDepth = _make_param(
        "maxDepth", "the greatest depth of a tree; more than 30 is lowered to 30"
    )
    numTrees = _make_param("numTrees", "the number of trees")
    maxBins = _make_param(
        "maxBins", "the thresholds that a split may choose from per feature"
    )
    maxCustomers = _make_param(
        "maxCustomers", "if set, learn from only so many rows, sampled by key"
    )
    minLeafRows = _make_param("minLeafRows", "the fewest rows in a leaf")
    blockTrees = _make_param("blockTrees", "the most trees that are grown together")

    def __init__(self, **settings) -> None:
        super().__init__()
        depth, n_trees = ForestSize()
        defaults = {
            name: getattr(Recipe, field) for name, field in _RECIPE_FIELDS.items()
        }
        self._setDefault(
            inputCols=list(MODEL_INPUTS), labelCol=LABEL_COL, keyCol=CUSTOMER_COL
        )
        self._setDefault(maxDepth=depth, numTrees=n_trees, **defaults)
        self.setParams(**settings)

    def setParams(self, **settings) -> BalancedForest:
        """Set parameters by name; ``explainParams()`` lists them."""
        if unknown := sorted(set(settings) - {param.name for param in self.params}):
            raise TypeError(f"unknown parameters: {', '.join(unknown)}")
        return self._set(**settings)

    def recipe(self) -> Recipe:
        """Return the parameters as the :class:`Recipe` used by the library's other jobs."""
        return Recipe(
            **{field: self.getOrDefault(name) for name, field in _RECIPE_FIELDS.items()}
        )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        (size,) = build_forest_grid(
            [self.getOrDefault("maxDepth")], [self.getOrDefault("numTrees")]
        )
        recipe = self.recipe()
        features = tuple(self.getInputCols())
        key_col = self.getOrDefault("keyCol")
        label_col = self.getLabelCol()
        require_columns(dataset, [key_col, label_col, *features], "the training table")
        # Labels other than 0 or 1 become null and are rejected during the fit.
        binary_label = F.when(
            F.col(label_col).cast("double").isin(0, 1), F.col(label_col).cast("int")
        )
        train = dataset.select(
            F.col(key_col).alias(CUSTOMER_COL), binary_label.alias(LABEL_COL), *features
        )
        # Balancing reads its input several times, so materialise it to run upstream stages once.
        with scratch_tables(dataset.sparkSession) as write_scratch:
            return to_pipeline_model(
                fit_balanced(write_scratch(train), size, recipe, features=features)
            )


def to_pipeline_model(model: ReturnModel) -> PipelineModel:
    """Convert ``model`` to built-in stages: an assembler, one forest per block and a SQL average.

    The pipeline adds ``return_probability`` and ``prediction``, a double by MLlib convention. Its
    input must contain the feature columns, without nulls, and neither of the two output columns.

    A ``PipelineModel`` keeps all its trees in memory and sends them to every task. Raises
    ``MemoryError`` if the forest is too large; :meth:`ReturnModel.predict` supports any size.
    """
    blocks = model.forest.blocks
    required_bytes = sum(block.nodes for block in blocks) * BYTES_PER_NODE
    if required_bytes > heap.get_available_bytes(SparkSession.active(), required_bytes):
        raise MemoryError(
            f"the forest's {required_bytes / heap.MEGABYTE:.0f} MB do not fit the heap at once"
        )
    stages = [VectorAssembler(inputCols=list(model.features), outputCol=_INPUT_COL)]
    vote_cols = [_VOTES_COL_TEMPLATE.format(block.first_tree) for block in blocks]
    for block, column in zip(blocks, vote_cols, strict=True):
        block_model = (
            block.open().copy().setFeaturesCol(_INPUT_COL).setRawPredictionCol(column)
        )
        stages.append(block_model.setProbabilityCol("").setPredictionCol(""))
    # SQL cannot index a vector, but a dense vector's string form is a full-precision JSON array.
    votes_expr = " + ".join(
        f"from_json(string({column}), 'array<double>')[1]" for column in vote_cols
    )
    query = f"""
        SELECT * EXCEPT ({", ".join([_INPUT_COL, *vote_cols])}),
            ({votes_expr}) / {model.forest.size.n_trees} AS return_probability,
            double(return_probability > 0.5) AS prediction
        FROM __THIS__"""
    return PipelineModel([*stages, SQLTransformer(statement=query)])
