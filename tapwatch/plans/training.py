"""Jobs that train, compare and save new models.

A model directory contains ``stored_models.parquet`` (manifests and weights), ``threat_classes.parquet``
(label order) and ``feature_bounds.parquet`` (scaling bounds). Every job reloads the model from that
directory before scoring, so its results match what a deployment would produce.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    quoted,
    string_array_literal,
)
from tapwatch.operators import learning, profiling
from tapwatch.operators.encoding import parse_protocol_lists
from tapwatch.operators.evaluation import is_known
from tapwatch.operators.features import window_features
from tapwatch.operators.labels import label_windows
from tapwatch.operators.learning import (
    DEFAULT_TRAINING_CONFIG,
    Classifier,
    TrainingConfig,
    Trainer,
)
from tapwatch.operators.neighbours import PROBES, find_nearest_neighbours
from tapwatch.operators.relational import (
    collect_bounded,
    null_safe_join,
    create_local_df,
)
from tapwatch.operators.scaling import Bounds, scale_with_fixed_bounds
from tapwatch.operators.scoring import load_classes, predict_with_fixed_bounds, verdict
from tapwatch.plans.detection import load_detector
from tapwatch.schemas import (
    FEATURE_BOUNDS_SCHEMA,
    NUMERIC_FEATURES,
    PREDICTION_COLUMNS,
    THREAT_CLASS_SCHEMA,
    WINDOW_KEY,
)
from tapwatch.session import checkpoint, run_concurrently, output_folder
from tapwatch.settings import DEFAULTS, BENIGN_LABEL, Settings
from tapwatch.sources import filesystem
from tapwatch.sources.archive import Archive
from tapwatch.sources.models import (
    load_inputs,
    load_networks,
    manifest_text,
    networks_to_df,
)
from tapwatch.sources.tables import Table

log = logging.getLogger(__name__)

CANDIDATE_CONFIGS = (
    TrainingConfig(regularisation=1e-1),
    TrainingConfig(regularisation=1e-3),
    TrainingConfig(hidden_layers=(24,), iterations=60),
)

_IS_ATTACK = f"label != '{BENIGN_LABEL}'"


def _holdout_predicate(key: str) -> str:
    return f"pmod({key}, 5) = 0"


def save_models(
    spark: SparkSession,
    folder: str,
    classifiers: Sequence[Classifier],
    classes: dict[str, str],
) -> None:
    """Write a model directory. The classifiers must have been trained on the same rows."""
    bounds_rows = {
        row
        for model in classifiers
        for row in zip(model.bounds.features, model.bounds.low, model.bounds.high)
    }
    class_rows = [
        (label, class_no, description)
        for class_no, (label, description) in enumerate(classes.items())
    ]
    tables = {
        "stored_models.parquet": networks_to_df(
            spark, [model.network for model in classifiers]
        ),
        "threat_classes.parquet": create_local_df(
            spark, class_rows, THREAT_CLASS_SCHEMA
        ),
        "feature_bounds.parquet": create_local_df(
            spark, sorted(bounds_rows), FEATURE_BOUNDS_SCHEMA
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(Table(spark, folder, name).write, df.coalesce(1))
            for name, df in tables.items()
        ),
    )


def load_classifier(
    spark: SparkSession, folder: str, name: str
) -> tuple[Classifier, dict[str, str]]:
    """Load the named classifier and the threat classes from a model directory."""
    archive = Archive(spark, folder)
    (network,), classes, bounds_df = run_concurrently(
        spark,
        lambda: load_networks(archive.models, [name]),
        lambda: load_classes(archive.classes),
        lambda: archive.feature_bounds,
    )
    return Classifier(network, Bounds.from_table(bounds_df, network.inputs)), classes


def _encode_known_labels(windows: DataFrame, classes: dict[str, str]) -> DataFrame:
    """Keep windows whose label exactly matches a class, and add the class index as ``class_no``."""
    known_df = windows.filter(is_known(list(classes)))
    return with_columns(
        known_df,
        class_no=f"int(array_position({string_array_literal(classes)}, label)) - 1",
    )


def _encode_binary_labels(windows: DataFrame) -> DataFrame:
    return with_columns(windows, class_no=f"int({_IS_ATTACK})")


def _with_predicted_class(
    windows: DataFrame, classifier: Classifier, classes: dict[str, str]
) -> DataFrame:
    top_class_expr = f"element_at({string_array_literal(classes)}, int(array_position(scores, array_max(scores))))"
    return with_columns(
        classifier.score(windows),
        predicted_class=top_class_expr,
        confidence="array_max(scores)",
    )


def _report_excluded_rows(
    baseline: DataFrame, classes: dict[str, str], out: str
) -> None:
    excluded_df = baseline.filter(f"NOT ({is_known(list(classes))})").select(
        "row_id", "label"
    )
    if (
        count := Table(baseline.sparkSession, out, "rows_left_out")
        .write(excluded_df)
        .count()
    ):
        log.warning(
            "%d baseline rows have no known label; see %s/rows_left_out", count, out
        )


def fit_multiclass_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train a threat classifier on 80% of the baseline, save it, and return its prediction for every row."""
    archive, out = Archive(spark, data_dir), output_folder(spark, out)
    baseline_df, classes, input_features = _load_training_data(archive, "multiclass")
    baseline_df = with_columns(baseline_df, held_out=_holdout_predicate("row_id"))
    model, _ = run_concurrently(
        spark,
        lambda: Trainer(baseline_df.filter("NOT held_out"), input_features).multiclass(
            len(classes), recipe
        ),
        lambda: _report_excluded_rows(archive.baseline, classes, out),
    )
    save_models(spark, out, [model], classes)
    predictions_df = _with_predicted_class(
        baseline_df, *load_classifier(spark, out, "multiclass")
    )
    return predictions_df.select(
        "row_id", "label", "held_out", "predicted_class", "confidence"
    )


def fit_binary_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a binary (attack or normal) classifier on 80% of the baseline, save it, and score every row."""
    archive, out = Archive(spark, data_dir), output_folder(spark, out)
    baseline_df, classes, input_features = _load_training_data(archive, "binary")
    baseline_df = with_columns(
        _encode_binary_labels(baseline_df),
        is_attack=_IS_ATTACK,
        held_out=_holdout_predicate("row_id"),
    )
    model, _ = run_concurrently(
        spark,
        lambda: Trainer(baseline_df.filter("NOT held_out"), input_features).binary(
            recipe
        ),
        lambda: _report_excluded_rows(archive.baseline, classes, out),
    )
    save_models(spark, out, [model], classes)
    reloaded_model, _ = load_classifier(spark, out, "binary")
    return reloaded_model.score(baseline_df).select(
        "row_id",
        "is_attack",
        "held_out",
        *aliased_columns(
            attack_score="scores[0]", verdict=verdict("scores[0]", settings)
        ),
    )


def _load_training_data(
    archive: Archive, model_name: str
) -> tuple[DataFrame, dict[str, str], tuple[str, ...]]:
    """Return the preprocessed baseline rows with known labels, the classes, and the named model's input features."""
    baseline_df, classes, input_features = run_concurrently(
        archive.spark,
        lambda: parse_protocol_lists(archive.baseline),
        lambda: load_classes(archive.classes),
        lambda: load_inputs(archive.models, model_name),
    )
    return _encode_known_labels(baseline_df, classes), classes, input_features


def train_detector(
    spark: SparkSession,
    data_dir: str,
    out: str,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> None:
    """Train both models on the full baseline and save them to the model directory ``out``."""
    archive = Archive(spark, data_dir)
    baseline_df, classes, input_features = _load_training_data(archive, "multiclass")
    models = run_concurrently(
        spark,
        lambda: Trainer(baseline_df, input_features).multiclass(len(classes), recipe),
        lambda: Trainer(
            _encode_binary_labels(baseline_df), load_inputs(archive.models, "binary")
        ).binary(recipe),
    )
    save_models(spark, out, models, classes)


def detect_with_new_models(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain both models and preview their predictions for the archived packets before a rollout."""
    out = output_folder(spark, out)
    windows_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(window_features(Archive(spark, data_dir).packets, settings)),
        lambda: train_detector(spark, data_dir, out),
    )
    return predict_with_fixed_bounds(
        windows_df, load_detector(spark, out), settings
    ).select(*WINDOW_KEY, *PREDICTION_COLUMNS)


def retrain_from_captures(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the baseline plus newly labelled captures, and test on a 20% holdout of the captures.

    The split is by capture because adjacent windows are similar enough to cause data leakage.
    """
    archive = Archive(spark, data_dir)
    out = output_folder(spark, out)
    windows_df, (baseline_df, classes, input_features) = run_concurrently(
        spark,
        lambda: checkpoint(window_features(archive.packets, settings)),
        lambda: _load_training_data(archive, "multiclass"),
    )
    labelled_df = checkpoint(label_windows(windows_df, archive.attack_runs, settings))
    capture_train_df = _encode_known_labels(
        labelled_df.filter(f"NOT {_holdout_predicate('capture_id')}"), classes
    )
    trainer = Trainer(
        baseline_df.unionByName(capture_train_df, allowMissingColumns=True),
        input_features,
    )
    save_models(spark, out, [trainer.multiclass(len(classes), recipe)], classes)
    predictions_df = _with_predicted_class(
        labelled_df.filter(_holdout_predicate("capture_id")),
        *load_classifier(spark, out, "multiclass"),
    )
    return predictions_df.select(*WINDOW_KEY, "label", "predicted_class", "confidence")


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    recipes: Sequence[TrainingConfig] = CANDIDATE_CONFIGS,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate training configs on the baseline and return all out-of-fold predictions.

    Accuracy per config and fold is written to ``cross_validation``. A model is then refitted on all
    rows with the best config and saved.
    """
    out = output_folder(spark, out)
    baseline_df, classes, input_features = _load_training_data(
        Archive(spark, data_dir), "multiclass"
    )
    baseline_df = with_columns(baseline_df, fold=f"int(pmod(row_id, {folds}))")
    train_dfs = [
        baseline_df,
        *(baseline_df.filter(f"fold != {fold}") for fold in range(folds)),
    ]
    full_trainer, *fold_trainers = run_concurrently(
        spark, *(partial(Trainer, train_df, input_features) for train_df in train_dfs)
    )

    def run_trial(config_no: int, fold: int) -> DataFrame:
        model = fold_trainers[fold].multiclass(len(classes), recipes[config_no - 1])
        fold_predictions_df = _with_predicted_class(
            baseline_df.filter(f"fold = {fold}"), model, classes
        )
        return fold_predictions_df.selectExpr(
            f"{config_no} AS setting_no", "row_id", "fold", "label", "predicted_class"
        )

    config_numbers = range(1, len(recipes) + 1)
    trials = [
        partial(run_trial, config_no, fold)
        for fold in range(folds)
        for config_no in config_numbers
    ]
    predictions_df = checkpoint(
        reduce(DataFrame.union, run_concurrently(spark, *trials))
    )
    accuracy_df = with_columns(
        predictions_df.groupBy("setting_no", "fold").agg(
            *aliased_columns(
                row_count="count(*)", right="count_if(label = predicted_class)"
            )
        ),
        accuracy="right / row_count",
        description=f"element_at({string_array_literal(map(str, recipes))}, setting_no)",
    )
    results = collect_bounded(
        Table(spark, out, "cross_validation").write(accuracy_df), len(trials), "trials"
    )
    best_config_no = max(
        config_numbers,
        key=lambda config_no: sum(
            row.right for row in results if row.setting_no == config_no
        ),
    )
    save_models(
        spark,
        out,
        [full_trainer.multiclass(len(classes), recipes[best_config_no - 1])],
        classes,
    )
    return with_columns(predictions_df, is_best=f"setting_no = {best_config_no}")


def leave_one_attack_out(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Estimate how well unseen attacks are detected by training a binary model without each attack class in turn.

    Each model scores its held-out class and 20% of the benign rows, which are also excluded from training.
    """
    baseline_df, classes, input_features = _load_training_data(
        Archive(spark, data_dir), "binary"
    )

    def run_trial(held_out_label: str) -> DataFrame:
        is_held_out_class = f"label = {quoted(held_out_label)}"
        is_test_row = f"({is_held_out_class} OR NOT {_IS_ATTACK} AND {_holdout_predicate('row_id')})"
        model = Trainer(
            _encode_binary_labels(baseline_df.filter(f"NOT {is_test_row}")),
            input_features,
        ).binary(recipe)
        return model.score(baseline_df.filter(is_test_row)).select(
            *aliased_columns(hidden_label=quoted(held_out_label)),
            "row_id",
            *aliased_columns(is_attack=is_held_out_class, attack_score="scores[0]"),
        )

    trials = [partial(run_trial, label) for label in classes if label != BENIGN_LABEL]
    return reduce(DataFrame.union, run_concurrently(spark, *trials))


def select_model_inputs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    multiclass_count: int = 71,
    binary_count: int = 40,
) -> DataFrame:
    """Select features by label-explained variance and write proposed manifests, ``multiclass.txt`` and ``binary.txt``.

    Returns every candidate feature with its scores and its position in each manifest.
    """
    archive = Archive(spark, data_dir)
    out = output_folder(spark, out)
    labels = list(load_classes(archive.classes))
    scores_df = profiling.explained_variance(
        parse_protocol_lists(archive.baseline.filter(is_known(labels))), labels
    )
    manifests = dict(
        zip(
            ("multiclass", "binary"),
            profiling.select_top_features(scores_df, multiclass_count, binary_count),
        )
    )
    position_exprs = {}
    for name, input_features in manifests.items():
        filesystem.write_text(spark, f"{out}/{name}.txt", manifest_text(input_features))
        position_exprs[f"{name}_input_no"] = (
            f"nullif(int(array_position({string_array_literal(input_features)}, feature)), 0)"
        )
    return with_columns(scores_df, **position_exprs)


def fit_anomaly_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit an anomaly model on benign traffic only, and return an anomaly score for each CSV window."""
    archive = Archive(spark, data_dir)
    out = output_folder(spark, out)
    model = learning.fit_anomaly_model(
        parse_protocol_lists(archive.baseline.filter(f"NOT {_IS_ATTACK}"))
    )
    model_df = Table(spark, out, "anomaly_model.parquet").write(
        networks_to_df(spark, [model])
    )
    (reloaded_model,) = load_networks(model_df, [model.name])
    scored_df = learning.with_anomaly_score(archive.stored_windows, reloaded_model)
    return scored_df.select("file_id", "line_no", "label", "anomaly_score")


def cluster_unknown_windows(
    spark: SparkSession, data_dir: str, out: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster the CSV windows with k-means, ignoring their labels, to suggest new threat classes.

    Each cluster's scaled feature means are written to ``cluster_means``, with the bounds needed to invert the scaling.
    """
    windows_df = checkpoint(
        parse_protocol_lists(Archive(spark, data_dir).stored_windows)
    )
    bounds = Bounds.fit(windows_df, NUMERIC_FEATURES)
    points_df = scale_with_fixed_bounds(windows_df, bounds, "double").select(
        "file_id", "line_no", "label", "inputs"
    )
    assignments_df, centroids = learning.cluster_kmeans(points_df, clusters)
    centroid_rows = [
        (cluster_no, *row)
        for cluster_no, centroid in centroids.items()
        for row in zip(NUMERIC_FEATURES, bounds.low, bounds.high, centroid)
    ]
    centroids_df = create_local_df(
        spark,
        centroid_rows,
        {"cluster_no": "int", **FEATURE_BOUNDS_SCHEMA, "scaled_mean": "double"},
    )
    Table(spark, output_folder(spark, out), "cluster_means").write(
        centroids_df.coalesce(1)
    )
    return assignments_df.drop("inputs")


def nearest_baseline_windows(
    spark: SparkSession, data_dir: str, probes: int = PROBES
) -> DataFrame:
    """Find each CSV window's approximate nearest neighbour in the baseline, searching the ``probes`` closest cells."""
    archive = Archive(spark, data_dir)
    baseline_df = parse_protocol_lists(archive.baseline)
    bounds = Bounds.fit(baseline_df, NUMERIC_FEATURES)

    def to_vectors(windows: DataFrame, *keys: str) -> DataFrame:
        return scale_with_fixed_bounds(windows, bounds, "double").selectExpr(
            *keys, "inputs AS vector"
        )

    queries_df = checkpoint(
        to_vectors(parse_protocol_lists(archive.stored_windows), "file_id", "line_no")
    )
    points_df = (
        to_vectors(baseline_df, "row_id")
        .groupBy("vector")
        .agg(*aliased_columns(point_id="min(row_id)"))
    )
    neighbours_df = find_nearest_neighbours(
        queries_df.select("vector").distinct(), points_df, probes
    )
    labelled_df = neighbours_df.join(
        baseline_df.selectExpr("row_id AS point_id", "label"), "point_id"
    )
    return null_safe_join(queries_df, labelled_df, ["vector"], "left").selectExpr(
        "file_id",
        "line_no",
        "point_id AS neighbour_row_id",
        "label AS neighbour_label",
        "distance",
    )
