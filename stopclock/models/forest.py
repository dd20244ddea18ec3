"""Random forest regression on MLlib, with features resolved by column name.

Model folders are versioned. Each version contains the MLlib ``forest``, its ``feature_columns.json`` and any other
artifacts saved with it. Only complete versions are loaded.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, avg, col, lit, xxhash64

from stopclock.functions.draws import DEFAULT_SEED
from stopclock.models.flat_trees import FlatTrees
from stopclock.models.growth import to_mllib_model, grow_forest, levels_fit_memory
from stopclock.operators.encoding import LABEL, encode_columns, materialize_encoded
from stopclock.sources.training_tables import FEATURE_LIST_FILE
from stopclock.storage.files import read_json, require_path, write_json
from stopclock.storage.tables import materialize, scratch_scope
from stopclock.storage.versions import find_latest_version, new_version

PREDICTION_COL = "predicted_delay_minutes"
METRICS_FILE = "model_metrics.json"

_FOREST_FOLDER = "forest"
_LABELS_FILE = "labels.json"
_VECTOR_COL = "feature_vector"
_WEIGHT_COL = "example_weight"
_RANDOM_COL = "example_draw"
_LEAVES_COL = "example_leaves"
_HELD_OUT_COL = "example_held_out"
_ESTIMATE_COL = "forest_estimate"
_MAX_SINGLE_TASK_ROWS = 4_000
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_FOR_HISTOGRAMS = 1_000_000
_MIN_ROWS_TO_GROUP = 1_000_000
_PILOT_ROWS = 20_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each additional level of depth costs a pass over the data and doubles the statistics shuffled.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    min_rows_per_leaf: int = 1
    features_per_split: str = "onethird"
    seed: int = DEFAULT_SEED


DEFAULT_FOREST = ForestSettings()
# Sized so that one leaf index per tree can be packed into a single bigint.
_PILOT_FOREST = ForestSettings(trees=7, max_depth=8)


class NoTrainingRowsError(ValueError):
    """Raised when there are no labelled rows to train on."""


@dataclass(frozen=True)
class LabelSummary:
    """The count, minimum, mean and maximum of a forest's training labels."""

    count: int
    least: float
    mean: float
    greatest: float


@dataclass(frozen=True)
class TrainingSet:
    """Encoded and materialized training rows."""

    table: DataFrame
    features: Sequence[str]
    label: str
    size: int
    labels: LabelSummary

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], label: str = LABEL
    ) -> TrainingSet:
        """Encode and materialize the rows with a non-null label."""
        return cls._of_stored(
            materialize_encoded(
                rows.filter(col(label).isNotNull()), [*features, label]
            ),
            features,
            label,
        )

    @classmethod
    def holding_out(
        cls,
        rows: DataFrame,
        is_test: Column,
        features: Sequence[str],
        label: str = LABEL,
    ) -> tuple[TrainingSet, DataFrame]:
        """Encode and materialize the labelled rows in one pass, and return the training set and the test rows."""
        flagged = rows.filter(col(label).isNotNull()).withColumn(_HELD_OUT_COL, is_test)
        encoded = materialize_encoded(flagged, [*features, label], _HELD_OUT_COL)
        train_df, test_df = (
            encoded.filter(col(_HELD_OUT_COL) == flag).drop(_HELD_OUT_COL)
            for flag in (False, True)
        )
        return cls._of_stored(train_df, features, label), test_df

    @classmethod
    def _of_stored(
        cls, table: DataFrame, features: Sequence[str], label: str
    ) -> TrainingSet:
        labels = LabelSummary(
            *table.agg(F.count("*"), F.min(label), avg(label), F.max(label)).first()
        )
        return cls(table, features, label, labels.count, labels)

    def vectors(self) -> DataFrame:
        """Return all examples as vectors, partitioned and sorted by value so that MLlib's sampling is deterministic."""
        rows = self._weighted
        sort_cols = [_RANDOM_COL]
        num_distinct = self._weighted.count()
        # Every task shuffles statistics for all active nodes. The square root balances that cost against rows per task.
        num_partitions = math.ceil(
            max(
                math.sqrt(num_distinct / _MAX_SINGLE_TASK_ROWS),
                num_distinct / _MAX_ROWS_PER_TASK,
            )
        )
        if num_distinct >= _MIN_ROWS_TO_GROUP:
            rows = self._with_pilot_leaves(rows, num_distinct)
            sort_cols = [_LEAVES_COL, _RANDOM_COL]
        return _with_feature_vector(
            rows.repartition(num_partitions, _RANDOM_COL).sortWithinPartitions(
                *sort_cols
            ),
            self.features,
        )

    def suit_histograms(self, regressor: RandomForestRegressor) -> bool:
        """Return whether the training set is large enough to make MLlib's fit slow and ``grow_forest`` supports it."""
        is_finite = math.isfinite(self.labels.greatest - self.labels.least)
        return (
            self.size >= _MIN_ROWS_FOR_HISTOGRAMS
            and is_finite
            and levels_fit_memory(regressor, len(self.features))
        )

    @cached_property
    def _weighted(self) -> DataFrame:
        """The deduplicated rows, weighted by count, so that duplicates cannot skew a partition."""
        weighted = self.table.groupBy(*self.table.columns).agg(
            F.count("*").alias(_WEIGHT_COL)
        )
        return materialize(
            weighted.withColumn(_RANDOM_COL, xxhash64(*self.table.columns)),
            "weighted-examples",
        )

    def _with_pilot_leaves(self, rows: DataFrame, size: int) -> DataFrame:
        """Add a sort key that clusters similar examples: their leaf indices in a small pilot forest fitted on a sample.

        Adjacent rows then take the same branches and update the same statistics, which improves CPU cache locality.
        The pilot forest affects only the row order; no rows are dropped.
        """
        sample = rows.filter(col(_RANDOM_COL) % max(size // _PILOT_ROWS, 1) == 0)
        sample = _with_feature_vector(
            sample.repartition(1).sortWithinPartitions(_RANDOM_COL), self.features
        )
        pilot = (
            _build_regressor(_PILOT_FOREST, self.label)
            .setLeafCol(_LEAVES_COL)
            .fit(sample)
        )
        leaves = vector_to_array(col(_LEAVES_COL)).cast("array<bigint>")
        base = 2**_PILOT_FOREST.max_depth
        sort_key = aggregate(
            leaves, lit(0).cast("bigint"), lambda acc, leaf: acc * base + leaf
        )
        return pilot.transform(_with_feature_vector(rows, self.features)).select(
            *rows.columns, sort_key.alias(_LEAVES_COL)
        )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its ordered feature names.

    Forests that were loaded from storage or trained from histograms have node data, so they score with ``flat_trees``.
    """

    model: RandomForestRegressionModel
    features: Sequence[str]
    labels: LabelSummary
    flat_trees: FlatTrees | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> Forest:
        """Fit on all labelled rows. The result is deterministic regardless of input partitioning, order or cluster."""
        with scratch_scope():
            return cls.grow(TrainingSet.of(rows, features, label), settings)

    @classmethod
    def grow(cls, training_set: TrainingSet, settings: ForestSettings) -> Forest:
        """Fit on a prepared training set, which can be reused across forests."""
        return cls.grow_depths(training_set, settings, [settings.max_depth])[0]

    @classmethod
    def grow_depths(
        cls, training_set: TrainingSet, settings: ForestSettings, depths: Sequence[int]
    ) -> list[Forest]:
        """Fit one forest per depth. On large training sets, shared tree levels are computed only once."""
        if not training_set.size:
            raise NoTrainingRowsError(
                f"No training row has a value for {training_set.label}"
            )
        features = training_set.features
        labels = training_set.labels
        regressors = [
            _build_regressor(replace(settings, max_depth=depth), training_set.label)
            for depth in depths
        ]
        deepest = max(regressors, key=RandomForestRegressor.getMaxDepth, default=None)
        if not deepest or not training_set.suit_histograms(deepest):
            return [
                cls(regressor.fit(training_set.vectors()), features, labels)
                for regressor in regressors
            ]
        return [
            cls(
                to_mllib_model(nodes, regressor, len(features)),
                features,
                labels,
                FlatTrees(nodes),
            )
            for regressor, nodes in zip(
                regressors, grow_forest(training_set.table, features, deepest, depths)
            )
        ]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str] | None = None
    ) -> Forest:
        """Load the latest forest saved in a folder. ``features`` overrides the saved feature list."""
        return cls.read(spark, get_current_version_path(spark, folder), features)

    @classmethod
    def read(
        cls, spark: SparkSession, version: str, features: Sequence[str] | None = None
    ) -> Forest:
        """Load the forest from a specific version of a model folder."""
        features = features or read_json(
            spark, require_path(spark, f"{version}/{FEATURE_LIST_FILE}", "Feature list")
        )
        model = RandomForestRegressionModel.load(f"{version}/{_FOREST_FOLDER}")
        if len(features) != model.numFeatures:
            raise ValueError(
                f"The model in {version} takes {model.numFeatures} features, not {len(features)}"
            )
        labels = LabelSummary(**read_json(spark, f"{version}/{_LABELS_FILE}"))
        return cls(
            model,
            features,
            labels,
            FlatTrees(spark.read.parquet(f"{version}/{_FOREST_FOLDER}/data")),
        )

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        folder: str | None,
        features: Sequence[str] | None = None,
    ) -> Forest | None:
        """Load the forest saved in a folder. If the model or its feature list is missing, warn and return ``None``."""
        if folder is None:
            return None
        version = find_latest_version(spark, folder)
        if version and (
            features := features or read_json(spark, f"{version}/{FEATURE_LIST_FILE}")
        ):
            return cls.read(spark, version, features)
        reason = (
            f"The model in {folder} has no feature list"
            if version
            else f"There is no model in {folder}"
        )
        warnings.warn(f"{reason}; using observed delays instead.", stacklevel=2)
        return None

    def save(
        self, spark: SparkSession, folder: str, metrics: Mapping | None = None
    ) -> None:
        """Atomically save the forest, its feature list and its metrics as the folder's latest version."""
        with new_version(spark, folder) as version:
            self.write(spark, version)
            if metrics is not None:
                write_json(spark, f"{version}/{METRICS_FILE}", metrics)

    def write(self, spark: SparkSession, version: str) -> None:
        """Write the forest, its feature list and its label summary into a ``new_version`` of a model folder."""
        self.model.save(f"{version}/{_FOREST_FOLDER}")
        write_json(spark, f"{version}/{FEATURE_LIST_FILE}", list(self.features))
        write_json(spark, f"{version}/{_LABELS_FILE}", asdict(self.labels))

    def score(self, rows: DataFrame, name: str = PREDICTION_COL) -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame with raw or encoded features.

        Raises ``ValueError`` naming any missing feature columns. Predictions are clipped to the range of
        the training labels, which floating-point error in the average could otherwise exceed.
        """
        feature_cols = encode_columns(rows, self.features)
        if self.flat_trees:
            scored = rows.withColumn(
                _ESTIMATE_COL, self.flat_trees.estimate(feature_cols)
            )
        else:
            scored = self.model.transform(_with_feature_vector(rows, feature_cols))
        clipped = F.least(
            F.greatest(_ESTIMATE_COL, lit(self.labels.least)), lit(self.labels.greatest)
        )
        return scored.withColumn(name, clipped).drop(_VECTOR_COL, _ESTIMATE_COL)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, in feature order; all 0 if no tree splits."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of a model folder's current version. Raises ``FileNotFoundError`` if it has none."""
    if (version := find_latest_version(spark, folder)) is None:
        raise FileNotFoundError(f"Saved model not found: {folder}")
    return version


def _build_regressor(settings: ForestSettings, label: str) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=_VECTOR_COL,
        labelCol=label,
        weightCol=_WEIGHT_COL,
        predictionCol=_ESTIMATE_COL,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_rows_per_leaf,
        featureSubsetStrategy=settings.features_per_split,
        seed=settings.seed,
    )


def _with_feature_vector(
    rows: DataFrame, feature_cols: Sequence[Column | str]
) -> DataFrame:
    return rows.withColumn(_VECTOR_COL, array_to_vector(array(*feature_cols)))
