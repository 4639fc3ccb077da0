"""Trained models and the manifests that list their input features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from tapwatch.functions.expressions import aliased_columns, string_array_literal
from tapwatch.functions.protocols import SLOTS
from tapwatch.operators.relational import collect_bounded, create_local_df
from tapwatch.schemas import NUMERIC_FEATURES, STORED_MODEL_SCHEMA
from tapwatch.sources import filesystem
from tapwatch.sources.feature_csv import header_name

# A manifest may list the training label under this name. It is not an input feature.
_LABEL_LINE = "class2"


class ModelError(ValueError):
    """Raised when a model is missing, malformed, or inconsistent with its manifest or class list."""


class Model(Protocol):
    """A picklable model that scores a matrix of scaled features with one row per window."""

    inputs: tuple[str, ...]
    output_count: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return ``output_count`` scores for each row of ``features``."""


def _softmax(values: np.ndarray) -> np.ndarray:
    exp_values = np.exp(values - values.max(axis=1, keepdims=True))
    return exp_values / exp_values.sum(axis=1, keepdims=True)


_ACTIVATIONS = {
    "relu": lambda values: np.maximum(values, 0.0),
    "sigmoid": lambda values: np.exp(-np.logaddexp(0.0, -values)),
    "softmax": _softmax,
    "tanh": np.tanh,
    "linear": lambda values: values,
}


class Layer(NamedTuple):
    """A dense layer. ``weights[i][j]`` connects input i to output j."""

    activation: str
    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class DenseNetwork:
    """A feed-forward network, validated against its inputs on construction."""

    name: str
    inputs: tuple[str, ...]
    layers: tuple[Layer, ...]

    def __post_init__(self) -> None:
        if not self.layers:
            raise ModelError(f"model {self.name} has no layers")
        input_dim = len(self.inputs)
        dim_source = "its manifest names"
        for layer_number, (activation, weights, bias) in enumerate(self.layers, 1):
            context = f"model {self.name}, layer {layer_number}"
            if activation not in _ACTIVATIONS:
                raise ModelError(f"{context}: unknown activation {activation!r}")
            if weights.ndim != 2 or bias.shape != weights.shape[1:]:
                raise ModelError(
                    f"{context}: weights of shape {weights.shape} do not fit a bias of shape {bias.shape}"
                )
            if len(weights) != input_dim:
                raise ModelError(
                    f"{context}: takes {len(weights)} inputs, but {dim_source} {input_dim}"
                )
            if not (np.isfinite(weights).all() and np.isfinite(bias).all()):
                raise ModelError(f"{context}: holds a missing or non-finite weight")
            input_dim = len(bias)
            dim_source = "the layer before gives"

    @property
    def output_count(self) -> int:
        """Output dimension of the last layer."""
        return len(self.layers[-1].bias)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Run a forward pass in double precision and return the last layer's outputs."""
        outputs = np.ascontiguousarray(features, dtype=np.float64)
        for activation, weights, bias in self.layers:
            # Unlike BLAS, einsum sums in a fixed order, so a score does not depend on other rows in the batch.
            outputs = _ACTIVATIONS[activation](
                np.einsum("ni,ij->nj", outputs, weights) + bias
            )
        return outputs


@dataclass(frozen=True, eq=False)
class OnnxModel:
    """A model exported to ONNX from any framework. Requires ``onnxruntime`` on the driver and all executors."""

    name: str
    inputs: tuple[str, ...]
    content: bytes

    def __post_init__(self) -> None:
        for input_dim in self._runtime.get_inputs()[0].shape[-1:]:
            if isinstance(input_dim, int) and input_dim != len(self.inputs):
                raise ModelError(
                    f"model {self.name} takes {input_dim} inputs, but its manifest names {len(self.inputs)}"
                )

    @property
    def output_count(self) -> int:
        """Number of scores per window."""
        return self.predict(np.zeros((1, len(self.inputs)))).size

    @cached_property
    def _runtime(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.content, options, providers=["CPUExecutionProvider"]
        )

    def __getstate__(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "_runtime"}

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Feed ``features`` to the graph's first input and return its first output."""
        scores = self._runtime.run(
            None, {self._runtime.get_inputs()[0].name: features.astype(np.float32)}
        )[0]
        return scores.astype(np.float64).reshape(len(features), -1)


def manifest_inputs(*, keep_quotes: bool = False) -> Column:
    """Parse the ``manifest`` column into input names, one per line, skipping blank lines and the label.

    Protocols are quoted in manifests (``protocol_1_'TCP'``) but not in indicator names. ``keep_quotes``
    preserves the legacy behavior, where these inputs match no indicator and are always 0.
    """
    lines_sql = r"transform(split(manifest, '\n'), line -> regexp_replace(line, r'^\s+|\s+\z', ''))"
    names_sql = rf"filter({lines_sql}, line -> replace(line, '\'') NOT IN ('', '{_LABEL_LINE}'))"
    return expr(
        names_sql
        if keep_quotes
        else rf"transform({names_sql}, line -> replace(line, '\''))"
    )


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest text files into ``model_name`` (from the file name) and ``manifest`` columns.

    Numeric features listed by their CSV header names (``ARP_count``) are normalized to column names.
    """
    headers_sql = string_array_literal(map(header_name, NUMERIC_FEATURES))
    normalized_line_sql = (
        rf"IF(array_contains({headers_sql}, btrim(line, ' \t\r')), lower(line), line)"
    )
    return spark.read.text(path, wholetext=True).select(
        *aliased_columns(
            model_name=r"regexp_replace(_metadata.file_name, r'\.[^.]*$', '')",
            manifest=rf"array_join(transform(split(value, '\n'), line -> {normalized_line_sql}), '\n')",
        )
    )


def model_manifests(models_df: DataFrame) -> DataFrame:
    """Explode manifests into one row per model input, with ``input_no`` (1-based), ``feature`` and ``kind``."""
    kind_sql = f"""CASE
        WHEN array_contains({string_array_literal(NUMERIC_FEATURES)}, feature) THEN 'number'
        WHEN feature RLIKE '^({"|".join(SLOTS)})_' THEN 'indicator'
        ELSE 'unknown' END"""
    inputs_df = models_df.select(
        "model_name", posexplode(manifest_inputs()).alias("place", "feature")
    )
    return inputs_df.selectExpr(
        "model_name", "place + 1 AS input_no", "feature", f"{kind_sql} AS kind"
    )


def load_inputs(models_df: DataFrame, name: str) -> tuple[str, ...]:
    """Load a stored model's input names without reading its weights."""
    return tuple(
        _collect_model_rows(
            models_df.select("model_name", manifest_inputs().alias("inputs")), [name]
        )[0].inputs
    )


def load_networks(
    models_df: DataFrame, names: Sequence[str], *, keep_quotes: bool = False
) -> list[DenseNetwork]:
    """Load the named networks from a model table."""
    parsed_df = models_df.select(
        "model_name", "layers", manifest_inputs(keep_quotes=keep_quotes).alias("inputs")
    )
    networks = []
    for row in _collect_model_rows(parsed_df, names):
        try:
            layers = tuple(
                Layer(activation, np.array(w, float), np.array(b, float))
                for activation, w, b in row.layers
            )
        except (TypeError, ValueError) as error:
            raise ModelError(
                f"model {row.model_name}: layers are missing or not rectangular"
            ) from error
        networks.append(DenseNetwork(row.model_name, tuple(row.inputs or ()), layers))
    return networks


def load_onnx_models(
    spark: SparkSession, model_dir: str, names: Sequence[str]
) -> list[OnnxModel]:
    """Load each ``<name>.onnx`` model and its ``<name>.txt`` manifest from ``model_dir``."""
    return [
        OnnxModel(
            name,
            load_inputs(read_manifests(spark, f"{model_dir}/{name}.txt"), name),
            filesystem.read_bytes(spark, f"{model_dir}/{name}.onnx"),
        )
        for name in names
    ]


def networks_to_df(spark: SparkSession, networks: Sequence[DenseNetwork]) -> DataFrame:
    """Serialize networks to model table rows that ``load_networks`` can read."""
    rows = [
        (
            network.name,
            manifest_text(network.inputs),
            [
                (activation, weights.tolist(), bias.tolist())
                for activation, weights, bias in network.layers
            ],
        )
        for network in networks
    ]
    return create_local_df(spark, rows, STORED_MODEL_SCHEMA)


def manifest_text(inputs: Sequence[str]) -> str:
    """Format input names as manifest text, one per line."""
    return "".join(f"{name}\n" for name in inputs)


def _collect_model_rows(models_df: DataFrame, names: Sequence[str]) -> list:
    rows = collect_bounded(
        models_df.filter(col("model_name").isin(*names)),
        len(names),
        f"models named {list(names)}",
    )
    rows_by_name = {row.model_name: row for row in rows}
    if missing := [name for name in names if name not in rows_by_name]:
        raise ModelError(f"no stored model is named {', '.join(missing)}")
    return [rows_by_name[name] for name in names]
