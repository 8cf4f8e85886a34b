"""Tree-based classifiers that predict `success_class` from named features."""

import json
import logging
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, explode, expr, lit

from marquee.functions.numbers import flag
from marquee.sources.files import Location
from marquee.sources.outputs import Output
from marquee.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SEED = 42

# Spark ML samples each partition independently, so the training data's partitioning is effectively a hyperparameter.
# It depends only on the data and this target size, never on the cluster.
PARTITION_ROWS = 100_000

# Spark ML holds the metadata for all features in a single process, which limits the number of features per model.
MAX_FLAGS = 100_000

# Declaring the classes saves a pass over the data and keeps both classes even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class DecisionTreeParams:
    """Decision tree hyperparameters."""

    max_depth: int = 5
    min_leaf_rows: int = 10
    partition_rows: int = PARTITION_ROWS

    def estimator(self) -> DecisionTreeClassifier:
        """Build a Spark estimator with these hyperparameters."""
        return DecisionTreeClassifier(
            maxDepth=self.max_depth, minInstancesPerNode=self.min_leaf_rows, seed=SEED
        )


@dataclass(frozen=True)
class RandomForestParams:
    """Random forest hyperparameters."""

    n_trees: int = 40
    max_depth: int = 7
    min_leaf_rows: int = 5
    partition_rows: int = PARTITION_ROWS

    def estimator(self) -> RandomForestClassifier:
        """Build a Spark estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. With a few thousand movies, deeper trees just overfit in cross-validation."""

    n_trees: int = 40
    max_depth: int = 2
    learning_rate: float = 0.2
    min_leaf_rows: int = 10
    partition_rows: int = PARTITION_ROWS

    def estimator(self) -> GBTClassifier:
        """Build a Spark estimator with these hyperparameters."""
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )


ClassifierParams = DecisionTreeParams | RandomForestParams | BoostingParams


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature `names` and the subset that are binary `flags`. Numeric features come first in the vector."""

    names: list[str]
    flags: list[str]

    @property
    def numbers(self) -> list[str]:
        """Names of the numeric (non-flag) features."""
        return list((Counter(self.names) - Counter(self.flags)).elements())


@dataclass(frozen=True)
class TrainingSet:
    """Training data with an assembled, checkpointed `features` vector that can be reused across fits."""

    rows: DataFrame
    inputs: FeatureSpec
    count: int


@dataclass(frozen=True)
class LabeledDataset:
    """Rows with a `row_id`, a `success_class` label and an `inputs` array holding the features listed in `names`.

    An optional `flags` column names the binary features that are 1 for each row; all others are 0. Flags are derived
    from the data and can have high cardinality, so they are stored sparsely and `flag_names` is populated on demand.
    """

    rows: DataFrame
    names: Sequence[str]
    flag_names: Sequence[str] = ()

    @classmethod
    def from_columns(cls, df: DataFrame, feature_cols: Sequence[str]) -> Self:
        """Build a dataset from a table with one column per numeric feature, such as a studio's own project list."""
        inputs = array(*(col(name).cast("double") for name in feature_cols))
        return cls(df.withColumn("inputs", inputs), list(feature_cols))

    @property
    def flags(self) -> Column:
        """Array column of each row's active flag names."""
        empty_array = array().cast("array<string>")
        return (
            coalesce("flags", empty_array)
            if "flags" in self.rows.columns
            else empty_array
        )

    def with_flag_names(self) -> Self:
        """Return a copy with all distinct flags in `flag_names`, which is required to train on all features."""
        distinct_flags = (
            self.rows.select(explode(self.flags))
            .distinct()
            .orderBy("col")
            .take(MAX_FLAGS + 1)
        )
        if len(distinct_flags) > MAX_FLAGS:
            raise ValueError(
                f"There are more than {MAX_FLAGS} flags; name the inputs that the model should use"
            )
        return replace(self, flag_names=[name for (name,) in distinct_flags])

    def where(self, condition: Column) -> Self:
        """Return a copy filtered by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_features(self, spec: FeatureSpec) -> DataFrame:
        """Assemble the `features` vector for `spec`, sparse when that is smaller. Null or missing features become 0."""
        expr_by_name = {
            name: f"nvl(inputs[{index}], 0d)" for index, name in enumerate(self.names)
        }
        exprs = [expr_by_name.get(name, "0d") for name in spec.numbers]
        input_cols = [f"_input_{index}" for index in range(len(exprs))]
        df = self.rows.withColumns(
            {
                "flags": self.flags,
                **dict(zip(input_cols, map(expr, exprs), strict=True)),
            }
        )
        if spec.flags:
            input_cols.append("_input_flags")
            df = CountVectorizerModel.from_vocabulary(
                spec.flags, "flags", input_cols[-1], binary=True
            ).transform(df)
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        ).transform(df)
        return assembled_df.drop(*input_cols, "inputs", "flags")

    def for_fitting(
        self, partition_rows: int, feature_names: Sequence[str] = ()
    ) -> TrainingSet:
        """Assemble the given features (default: all), partitioned and sorted for reproducible fits on any cluster."""
        if feature_names:
            spec = FeatureSpec(
                list(feature_names),
                [name for name in feature_names if name not in self.names],
            )
        else:
            spec = FeatureSpec([*self.names, *self.flag_names], list(self.flag_names))
        row_count = self.rows.count()
        partitioned_df = self.with_features(spec).repartition(
            max(1, math.ceil(row_count / partition_rows)), "row_id"
        )
        return TrainingSet(
            checkpoint(partitioned_df.sortWithinPartitions("row_id")), spec, row_count
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its feature spec and hyperparameters."""

    model: ProbabilisticClassificationModel
    vector: FeatureSpec
    settings: ClassifierParams

    @property
    def inputs(self) -> list[str]:
        """Names of the model's features."""
        return self.vector.names

    @classmethod
    def fit(
        cls,
        params: ClassifierParams,
        train: LabeledDataset,
        feature_names: Sequence[str] = (),
    ) -> Self:
        """Fit a classifier on the given features (default: all)."""
        return cls.fit_assembled(
            params, train.for_fitting(params.partition_rows, feature_names)
        )

    @classmethod
    def fit_assembled(cls, params: ClassifierParams, train: TrainingSet) -> Self:
        """Fit on an assembled training set. If it is empty, the model predicts a probability of 0.5 for every movie."""
        df = train.rows
        if not train.count:
            log.warning(
                "There are no train rows; the model will give every movie even odds"
            )
            zero_vector = array_to_vector(
                array_repeat(lit(0.0), len(train.inputs.names))
            )
            df = (
                df.sparkSession.range(2, numPartitions=1)
                .toDF("success_class")
                .withColumn("features", zero_vector)
            )
        label = (
            col("success_class")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        return cls(
            params.estimator().fit(df.select("features", label)), train.inputs, params
        )

    def score(self, dataset: LabeledDataset) -> DataFrame:
        """Score the dataset, replacing `inputs` and `flags` with `hit_probability` and `predicted_class`."""
        scored_df = self.model.transform(dataset.with_features(self.vector))
        keep_cols = [
            name for name in dataset.rows.columns if name not in ("inputs", "flags")
        ]
        probability_df = scored_df.select(
            *keep_cols, vector_to_array(col("probability"))[1].alias("hit_probability")
        )
        return probability_df.withColumn(
            "predicted_class", flag(col("hit_probability") > 0.5)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return (feature, importance) pairs, where importance is the feature's share of the total split gain."""
        importances = self.model.featureImportances.toArray().tolist()
        return list(
            zip([*self.vector.numbers, *self.vector.flags], importances, strict=True)
        )

    def save(self, output: Output, *artifact_writers: Callable[[str], None]) -> None:
        """Atomically save the model, feature spec, hyperparameters and any files written by `artifact_writers`."""
        with output.new_folder() as folder:
            self.model.save(f"{folder}/model")
            metadata = {
                "inputs": asdict(self.vector),
                "settings": asdict(self.settings),
            }
            Location(output.spark, f"{folder}/description.json").create(
                json.dumps(metadata)
            )
            for write_artifact in artifact_writers:
                write_artifact(folder)

    @classmethod
    def load_boosted(cls, output: Output) -> Self:
        """Load a saved gradient-boosted model with its feature spec and hyperparameters."""
        folder = output.require()[-1]
        metadata = json.loads(
            Location(output.spark, f"{folder}/description.json").read_text()
        )
        model = GBTClassificationModel.load(f"{folder}/model")
        return cls(
            model,
            FeatureSpec(**metadata["inputs"]),
            BoostingParams(**metadata["settings"]),
        )
