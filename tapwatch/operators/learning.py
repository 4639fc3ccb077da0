"""Model training on prepared windows with MLlib.

Classifiers are converted to dense networks, the format used for stored models, so a newly trained
classifier can replace a stored model in any detection job.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log1p, signum, transform

from tapwatch.functions.expressions import (
    with_columns,
    double_array_literal,
    aliased_columns,
    evaluate_once,
)
from tapwatch.functions.vectors import (
    distance,
    elementwise_aggregates,
    from_matrix,
    to_matrix,
)
from tapwatch.operators.encoding import feature_vector
from tapwatch.operators.profiling import compute_mean_and_covariance
from tapwatch.operators.relational import collect_bounded
from tapwatch.operators.scaling import Bounds, scale_with_fixed_bounds
from tapwatch.operators.scoring import MAX_CLASSES
from tapwatch.schemas import NUMERIC_FEATURES
from tapwatch.session import checkpoint
from tapwatch.sources.models import DenseNetwork, Layer, Model

_SEED = 7
# Logit for classes absent from the training data, low enough that they are never predicted.
_ABSENT_CLASS_LOGIT = -1e4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for logistic regression, or for a multilayer perceptron if ``hidden_layers`` is set."""

    hidden_layers: tuple[int, ...] = ()
    regularisation: float = 1e-3
    iterations: int = 30

    def __str__(self) -> str:
        if self.hidden_layers:
            return f"perceptron with hidden layers {list(self.hidden_layers)}, {self.iterations} iterations"
        return f"logistic regression with L2 penalty {self.regularisation:g}, {self.iterations} iterations"


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class Classifier:
    """A trained network and the scaling bounds of its training data."""

    network: DenseNetwork
    bounds: Bounds

    def score(self, windows: DataFrame) -> DataFrame:
        """Add ``scores``: one probability per class, or the attack probability for a binary model."""
        return (
            scale_with_fixed_bounds(windows, self.bounds)
            .withColumn("scores", apply_model(self.network, "inputs"))
            .drop("inputs")
        )


def apply_model(model: Model, inputs: str | Column) -> Column:
    """Return the model's outputs for an array column of input features."""

    @arrow_udf("array<double>")
    def run_model(vectors: pa.Array) -> pa.Array:
        return from_matrix(model.predict(to_matrix(vectors, len(model.inputs))))

    return evaluate_once(run_model(inputs))


class Trainer:
    """Min-max scales windows once and fits any number of classifiers with ``class_no`` as the label."""

    def __init__(self, windows: DataFrame, inputs: Sequence[str]):
        self._bounds = Bounds.fit(windows, inputs)
        # Every iteration rescans the training data, so rebalance it into well-sized partitions first.
        scaled_df = scale_with_fixed_bounds(windows, self._bounds).select(
            "inputs", "class_no"
        )
        training_df = checkpoint(scaled_df.hint("rebalance", "inputs"))
        class_rows = collect_bounded(
            training_df.select("class_no").distinct(), MAX_CLASSES, "classes"
        )
        self._present = sorted(row.class_no for row in class_rows)
        self._examples = training_df.select(
            array_to_vector(col("inputs")).alias(
                "features", metadata={"ml_attr": {"num_attrs": len(inputs)}}
            ),
            *aliased_columns(
                label=f"array_position({double_array_literal(self._present)}, double(class_no)) - 1D"
            ),
        )

    def multiclass(
        self, class_count: int, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
    ) -> Classifier:
        """Train a classifier with one output per class. Classes without training rows are never predicted."""
        *hidden_layers, (fitted_weights, fitted_bias) = self._fit(config)
        weights = np.zeros((len(fitted_weights), class_count))
        bias = np.full(class_count, _ABSENT_CLASS_LOGIT)
        weights[:, self._present], bias[self._present] = fitted_weights, fitted_bias
        layers = (
            *(Layer("sigmoid", *layer) for layer in hidden_layers),
            Layer("softmax", weights, bias),
        )
        return Classifier(
            DenseNetwork("multiclass", self._bounds.features, layers), self._bounds
        )

    def binary(self, config: TrainingConfig = DEFAULT_TRAINING_CONFIG) -> Classifier:
        """Train a binary classifier whose single output is the probability of class 1."""
        *hidden_layers, softmax_layer = self.multiclass(2, config).network.layers
        # A softmax over two logits is the sigmoid of their difference.
        output_layer = Layer(
            "sigmoid", np.diff(softmax_layer.weights), np.diff(softmax_layer.bias)
        )
        return Classifier(
            DenseNetwork(
                "binary", self._bounds.features, (*hidden_layers, output_layer)
            ),
            self._bounds,
        )

    def _fit(self, config: TrainingConfig) -> list[tuple[np.ndarray, np.ndarray]]:
        """Fit a model on the classes present in the training data and return each layer's weights and bias."""
        layer_sizes = [
            len(self._bounds.features),
            *config.hidden_layers,
            len(self._present),
        ]
        if len(self._present) < 2:
            return [
                (np.zeros((layer_sizes[0], layer_sizes[-1])), np.zeros(layer_sizes[-1]))
            ]
        if not config.hidden_layers:
            estimator = LogisticRegression(
                family="multinomial", regParam=config.regularisation
            )
            model = estimator.setMaxIter(config.iterations).fit(self._examples)
            return [
                (model.coefficientMatrix.toArray().T, model.interceptVector.toArray())
            ]
        model = MultilayerPerceptronClassifier(
            layers=layer_sizes, maxIter=config.iterations, seed=_SEED
        ).fit(self._examples)
        # MLlib flattens each layer as its weights, grouped by input, followed by its bias.
        end_offsets = np.cumsum(
            [(n_in + 1) * n_out for n_in, n_out in itertools.pairwise(layer_sizes)]
        )
        layer_params = [
            params.reshape(-1, n_out)
            for params, n_out in zip(
                np.split(model.weights.toArray(), end_offsets), layer_sizes[1:]
            )
        ]
        return [(params[:-1], params[-1]) for params in layer_params]


def _log_scale_features() -> Column:
    """Apply a signed log transform to the 33 numeric features, making traffic volumes roughly normal."""
    return transform(
        feature_vector(NUMERIC_FEATURES),
        lambda value: signum(value) * log1p(F.abs(value)),
    )


def fit_anomaly_model(benign_df: DataFrame) -> DenseNetwork:
    """Fit a Gaussian model to benign traffic and return it as a linear whitening transform."""
    mean, covariance = compute_mean_and_covariance(
        benign_df.select(_log_scale_features().alias("logs")),
        "logs",
        len(NUMERIC_FEATURES),
    )
    # Ratios are derived from counts and some counts are constant; the ridge term keeps the matrix invertible.
    ridge = np.diag(1e-3 * covariance.diagonal() + 1e-6)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance + ridge)).T
    return DenseNetwork(
        "anomaly", NUMERIC_FEATURES, (Layer("linear", whitening, -mean @ whitening),)
    )


def with_anomaly_score(windows: DataFrame, model: DenseNetwork) -> DataFrame:
    """Add ``anomaly_score``, the Mahalanobis distance from benign traffic."""
    whitened_df = windows.withColumn(
        "whitened", apply_model(model, _log_scale_features())
    )
    origin = f"array_repeat(0D, {model.output_count})"
    return with_columns(whitened_df, anomaly_score=distance("whitened", origin)).drop(
        "whitened"
    )


def cluster_kmeans(
    scaled_df: DataFrame, cluster_count: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Run k-means on ``inputs`` and return the clustered rows and each cluster's centroid.

    Adds ``cluster_no`` and the ``distance`` to that cluster's centroid.
    """
    points = checkpoint(scaled_df.hint("rebalance", "inputs")).withColumn(
        "features", array_to_vector(col("inputs"))
    )
    if points.isEmpty():
        return with_columns(points.drop("features"), cluster_no="0", distance="0D"), {}
    model = KMeans(
        k=cluster_count, seed=_SEED, maxIter=100, tol=1e-2, predictionCol="cluster_no"
    ).fit(points)
    clustered_df = model.transform(points).drop("features")
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        *aliased_columns(**elementwise_aggregates("inputs", "mean"))
    )
    centroids = dict(collect_bounded(centroids_df, cluster_count, "clusters"))
    centroid_map_sql = f"map({', '.join(f'{cluster_no}, {double_array_literal(centroid)}' for cluster_no, centroid in centroids.items())})"
    return (
        with_columns(
            clustered_df, distance=distance("inputs", f"{centroid_map_sql}[cluster_no]")
        ),
        centroids,
    )
