"""The random forest consumption model, with the preprocessing and metadata needed for inference."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from gridflow.functions.numbers import double_literal
from gridflow.model import binned_forest
from gridflow.model.mllib_trees import TreeArrays
from gridflow.model.preparation import PreparedHistory, column_means
from gridflow.operators.sampling import SEED
from gridflow.schema import FORECAST_TIME_FEATURES, LABEL
from gridflow.workspace import cached, create_local_dataframe

_FEATURES_COLUMN = "_features"
_REGION_COLUMN = "region_code"
# Lower values need more passes over the data; higher values are slower because the histograms exceed the CPU cache.
_HISTOGRAM_MEGABYTES = 32


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Training time grows with `max_depth`, and doubles per level once the trees are large relative to the row count.

    Region codes are nominal, so a depth-limited tree cannot separate hundreds of regions with numeric thresholds.
    With `region_as_category`, a split can separate any subset of regions from the rest. Every tree node then keeps
    statistics for every region, so training fails fast if there are more than `max_categories` regions.

    MLlib's regressor handles tables of up to `max_regressor_rows` rows, categorical regions, and trees deeper than 12
    levels. Larger tables use `binned_forest`, which grows the same kind of trees on all rows at a much lower cost,
    with its own bootstrap sampling.
    """

    n_trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    seed: int = SEED
    region_as_category: bool = False
    max_categories: int = 10_000
    max_regressor_rows: int = 100_000


def imputed_feature_sql(name: str, median: float) -> str:
    """Return a SQL expression that imputes a feature's nulls and NaNs with the median and clips infinities."""
    return f"least(greatest(coalesce(nanvl(double({name}), NULL), {double_literal(median)}), -1e300), 1e300)"


def _build_preprocessing_stages(
    features: Sequence[str], medians: Mapping[str, float], regions: Sequence[float]
) -> tuple[SQLTransformer, VectorAssembler]:
    """Build stages that impute medians, clip infinities (which MLlib rejects) and assemble the feature vector.

    If `regions` is not empty, each region is encoded as its index in that list. Unknown regions map to index 0.
    """
    input_exprs = {name: imputed_feature_sql(name, medians[name]) for name in features}
    if regions:
        regions_sql = f"array({', '.join(map(double_literal, regions))})"
        input_exprs[_REGION_COLUMN] = (
            f"double(greatest(array_position({regions_sql}, {input_exprs[_REGION_COLUMN]}) - 1, 0))"
        )
    select_list = ", ".join(
        f"{expr} AS _input_{name}" for name, expr in input_exprs.items()
    )
    return (
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_input_{name}" for name in features],
            outputCol=_FEATURES_COLUMN,
        ),
    )


class Forecaster(ABC):
    """Base class for consumption models, exposing their `features` and the `means` of their training data."""

    features: tuple[str, ...]
    means: dict[str, float]

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a DataFrame of numeric features."""

    @property
    def mean_label(self) -> float:
        return self.means[LABEL]

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add a prediction column based only on the region and calendar features.

        All other features are set to their training means for scoring, and dropped from the result.
        """
        mean_cols = {
            name: lit(self.means[name])
            for name in self.features
            if name not in FORECAST_TIME_FEATURES
        }
        return self.predict(df.withColumns(mean_cols)).drop(*mean_cols)


@dataclass(frozen=True)
class ConsumptionModel(Forecaster):
    """A fitted forest with its feature order, imputation medians and training means.

    `pipeline` takes numeric features, which may have missing values, and adds `prediction`. It uses only built-in
    stages, so any Spark application can load and apply it. `n_partitions` is the number of training partitions, and
    `regions` lists the region categories, if any. With `scores_in_batches`, which is set when training on a large
    table, `predict` uses a vectorized UDF that gives the same predictions with a higher startup cost and a lower
    per-row cost.
    """

    pipeline: PipelineModel
    features: tuple[str, ...]
    medians: dict[str, float]
    means: dict[str, float]
    n_train: int
    n_partitions: int | None = None
    regions: list[float] = field(default_factory=list)
    evaluation: dict[str, dict[str, Any]] = field(default_factory=dict)
    scores_in_batches: bool = False

    @property
    def forest(self) -> RandomForestRegressionModel:
        return next(
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, RandomForestRegressionModel)
        )

    @cached_property
    def _trees(self) -> TreeArrays:
        return TreeArrays.of(SparkSession.active(), self.forest)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a numeric batch or streaming DataFrame, imputing missing values with medians."""
        if self.scores_in_batches:
            feature_cols = [
                F.expr(imputed_feature_sql(name, self.medians[name]))
                for name in self.features
            ]
            return df.withColumn(
                output_col, self._trees.prediction(df.sparkSession, feature_cols)
            )
        return self.pipeline.transform(df).withColumnRenamed("prediction", output_col)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances (share of squared error reduction), ranked from 1 with ties broken by name."""
        scores = dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )
        ranked = sorted(scores, key=lambda name: (-scores[name], name))
        return create_local_dataframe(
            spark,
            [
                (name, name in FORECAST_TIME_FEATURES, scores[name], rank)
                for rank, name in enumerate(ranked, start=1)
            ],
            "feature string, known_ahead boolean, importance double, importance_rank int",
        )


def _num_mllib_partitions(n_rows: int) -> int:
    """Return the partition count. The square root balances rows per task against each task's histogram shuffle cost."""
    return math.ceil(math.sqrt(n_rows / 1000))


def _regions_by_row_count(df: DataFrame, max_regions: int) -> list[float]:
    """Return the distinct regions in descending order of row count."""
    counts = (
        df.groupBy(_REGION_COLUMN)
        .count()
        .orderBy(desc("count"), _REGION_COLUMN)
        .limit(max_regions + 1)
        .collect()
    )
    if len(counts) > max_regions:
        raise ValueError(
            f"There are more than {max_regions} regions: raise max_categories, or treat them as numbers"
        )
    return [region for region, _ in counts]


def compute_training_means(
    df: DataFrame, features: Sequence[str]
) -> tuple[dict[str, float], int]:
    """Return the label and feature means and the row count. Raises `ValueError` if `df` is empty."""
    means = column_means(df, [LABEL, *features]).first().asDict()
    n_train = means.pop("n_rows")
    if not n_train:
        raise ValueError("There are no rows to train on")
    return means, n_train


def _fit_with_regressor(
    df: DataFrame,
    n_partitions: int,
    preprocessor: PipelineModel,
    regressor: RandomForestRegressor,
    n_regions: int,
) -> RandomForestRegressionModel:
    # MLlib bootstraps each tree by row position. Repartitioning and sorting by value alone makes the model
    # deterministic across input layouts and clusters, even when a lost partition is recomputed.
    # Sorting by region and time first routes adjacent rows to the same tree nodes, which is faster.
    sort_cols = sorted(df.columns, key=lambda name: name not in FORECAST_TIME_FEATURES)
    imputer, assembler = preprocessor.stages
    imputed_df = imputer.transform(
        df.repartition(n_partitions, *df.columns).sortWithinPartitions(*sort_cols)
    )
    if n_regions:
        imputed_df = imputed_df.withMetadata(
            f"_input_{_REGION_COLUMN}",
            {"ml_attr": {"type": "nominal", "num_vals": n_regions}},
        )
    with cached(
        assembler.transform(imputed_df).select(_FEATURES_COLUMN, LABEL)
    ) as train_df:
        return regressor.fit(train_df)


def fit_forests(
    history: PreparedHistory,
    depths: Sequence[int],
    condition: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> dict[int, ConsumptionModel]:
    """Fit one forest per depth, as `fit_forest` would. On a large table, the fits share their passes over the data."""
    train_df = (history.rows.filter(condition) if condition else history.rows).select(
        LABEL, *history.features
    )
    means, n_train = compute_training_means(train_df, history.features)
    regions = (
        _regions_by_row_count(train_df, settings.max_categories)
        if settings.region_as_category
        else []
    )
    imputer, assembler = _build_preprocessing_stages(
        history.features, history.medians, regions
    )
    regressor = RandomForestRegressor(
        featuresCol=_FEATURES_COLUMN,
        labelCol=LABEL,
        numTrees=settings.n_trees,
        maxBins=max(settings.max_bins, len(regions)),
        seed=settings.seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=_HISTOGRAM_MEGABYTES,
    )
    temp_cols = ", ".join([*assembler.getInputCols(), _FEATURES_COLUMN])
    cleanup = SQLTransformer(statement=f"SELECT * EXCEPT ({temp_cols}) FROM __THIS__")

    def build_model(
        forest: RandomForestRegressionModel, n_partitions: int, is_binned: bool
    ) -> ConsumptionModel:
        metadata = (
            history.features,
            history.medians,
            means,
            n_train,
            n_partitions,
            regions,
        )
        return ConsumptionModel(
            PipelineModel([imputer, assembler, forest, cleanup]),
            *metadata,
            scores_in_batches=is_binned,
        )

    models = {}
    use_binned = n_train > settings.max_regressor_rows and not regions
    if binned_depths := [
        depth for depth in depths if use_binned and depth <= binned_forest.MAX_DEPTH
    ]:
        n_partitions = binned_forest.num_training_partitions(n_train)
        imputed_df = imputer.transform(train_df).select(
            col(LABEL).cast("double"), *assembler.getInputCols()
        )
        for depth, forest in binned_forest.fit(
            imputed_df, n_train, n_partitions, regressor, binned_depths
        ).items():
            models[depth] = build_model(forest, n_partitions, is_binned=True)
    for depth in sorted(set(depths) - set(binned_depths)):
        n_partitions, preprocessor = _num_mllib_partitions(n_train), PipelineModel(
            [imputer, assembler]
        )
        forest = _fit_with_regressor(
            train_df,
            n_partitions,
            preprocessor,
            regressor.copy().setMaxDepth(depth),
            len(regions),
        )
        models[depth] = build_model(forest, n_partitions, is_binned=False)
    return {depth: models[depth] for depth in depths}


def fit_forest(
    history: PreparedHistory,
    condition: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> ConsumptionModel:
    """Fit a forest on the prepared rows that match the SQL `condition`. Every node may split on any feature."""
    return fit_forests(history, [settings.max_depth], condition, settings)[
        settings.max_depth
    ]
