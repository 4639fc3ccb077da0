"""Tests for model training, including evaluation on held-out rows."""

from pathlib import Path

import numpy as np
import pytest

from tapwatch import schemas
from tapwatch.functions.expressions import with_columns
from tapwatch.operators.encoding import parse_protocol_lists
from tapwatch.operators.learning import TrainingConfig, Trainer
from tapwatch.operators.profiling import explained_variance
from tapwatch.plans import training
from tapwatch.plans.sql import load_statement
from tapwatch.sources.archive import Archive
from tapwatch.sources.tables import Table
from tests.builders import create_data_folder, table
from tests.compare import assert_same_rows, to_feature_matrix, records, run_sql, values

KNOWN_LABEL_ROWS_SQL = "SELECT row_id, label FROM baseline_windows WHERE label IN (SELECT label FROM threat_classes)"


def accuracy(rows):
    return np.mean([row["label"] == row["predicted_class"] for row in rows])


def auc(rows, score_col="attack_score", is_positive=lambda row: row["is_attack"]):
    positive_scores, negative_scores = (
        np.array([row[score_col] for row in rows if is_positive(row) == target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None]).mean() + 1) / 2


def build_training_examples(spark, rows):
    baseline_df = table(
        spark,
        schemas.BASELINE_SCHEMA,
        [
            {"arp_count": arp, "ssh_count": ssh, "row_id": class_no}
            for arp, ssh, class_no in rows
        ],
    )
    return with_columns(parse_protocol_lists(baseline_df), class_no="int(row_id)")


def test_perceptron_converted_to_dense_network_predicts_xor(spark):
    xor_rows = [(0.0, 0.0, 0), (9.0, 9.0, 0), (0.0, 9.0, 1), (9.0, 0.0, 1)]
    train_df = build_training_examples(spark, xor_rows * 5)
    model = Trainer(train_df, ["arp_count", "ssh_count"]).binary(
        TrainingConfig(hidden_layers=(6, 4), iterations=100)
    )
    assert all(
        abs(score - class_no) < 0.1
        for class_no, score in values(model.score(train_df), "class_no", "scores[0]")
    )


@pytest.mark.parametrize("present", [[2], [1, 3]])
def test_class_without_training_rows_is_never_predicted(spark, present):
    train_df = build_training_examples(
        spark, [(float(class_no), 0.0, class_no) for class_no in present] * 3
    )
    scored_rows = values(
        Trainer(train_df, ["arp_count", "ssh_count"]).multiclass(5).score(train_df),
        "class_no",
        "scores",
    )
    assert all(
        len(scores) == 5 and np.argmax(scores) == class_no
        for class_no, scores in scored_rows
    )


def test_multiclass_model(spark, data_dir, out):
    predictions_df = training.fit_multiclass_model(spark, data_dir, out)
    assert_same_rows(
        predictions_df.select("row_id", "label"),
        run_sql(KNOWN_LABEL_ROWS_SQL, data_dir),
    )
    rows = records(predictions_df)
    assert all(
        row["held_out"] == (row["row_id"] % 5 == 0) and 1 / 7 <= row["confidence"] <= 1
        for row in rows
    )
    assert accuracy([row for row in rows if row["held_out"]]) >= 0.8
    excluded_df = Table(spark, out, "rows_left_out").read()
    assert (
        excluded_df.count() == Archive(spark, data_dir).baseline.count() - len(rows) > 0
    )


def test_binary_model_is_not_affected_by_held_out_rows(spark, data_dir, tmp_path):
    predictions_df = training.fit_binary_model(spark, data_dir)
    assert auc(records(predictions_df.filter("held_out"))) >= 0.9

    corrupted_df = with_columns(
        Archive(spark, data_dir).baseline,
        label="IF(row_id % 5 = 0, 'Hydra', label)",
        all_packets_count="IF(row_id % 5 = 0, 1e12, all_packets_count)",
    )
    refit_predictions_df = training.fit_binary_model(
        spark, create_data_folder(tmp_path, data_dir, baseline_windows=corrupted_df)
    )
    assert_same_rows(
        refit_predictions_df.filter("NOT held_out"),
        predictions_df.filter("NOT held_out"),
    )


def test_retraining_evaluates_on_held_out_captures(spark, data_dir):
    predictions_df = training.retrain_from_captures(spark, data_dir)
    labelled_sql = load_statement("export_labelled_features")
    held_out_sql = f"SELECT capture_id, window_start, label FROM ({labelled_sql}) WHERE capture_id % 5 = 0"
    assert_same_rows(
        predictions_df.select("capture_id", "window_start", "label"),
        run_sql(held_out_sql, data_dir),
    )
    known_label_rows = records(
        predictions_df.join(Archive(spark, data_dir).classes, "label", "left_semi")
    )
    assert accuracy(known_label_rows) >= 0.75
    assert (
        accuracy([row for row in known_label_rows if row["label"] != "Regular_traffic"])
        >= 0.5
    )


def test_cross_validation_selects_best_hyperparameters(spark, data_dir, out):
    rows = records(training.cross_validate_models(spark, data_dir, out))
    assert len({(row["setting_no"], row["row_id"]) for row in rows}) == len(rows)
    assert len(rows) == 3 * run_sql(KNOWN_LABEL_ROWS_SQL, data_dir).num_rows
    accuracies = [
        accuracy([row for row in rows if row["setting_no"] == setting_no])
        for setting_no in (1, 2, 3)
    ]
    assert max(accuracies) >= 0.8
    assert all(
        row["is_best"] == (row["setting_no"] == np.argmax(accuracies) + 1)
        and row["fold"] == row["row_id"] % 3
        for row in rows
    )
    assert values(
        Table(spark, out, "cross_validation").read(),
        "count(*)",
        "count(DISTINCT description)",
    ) == [(9, 3)]
    assert (
        training.load_classifier(spark, out, "multiclass")[0].network.output_count == 7
    )


def test_held_out_attack_classes_are_distinguished_from_regular_traffic(
    spark, data_dir
):
    predictions_df = training.leave_one_attack_out(spark, data_dir)
    expected_sql = """SELECT hidden.label AS hidden_label, row_id, tested.label = hidden.label AS is_attack
        FROM threat_classes AS hidden, baseline_windows AS tested
        WHERE hidden.label != 'Regular_traffic'
        AND (is_attack OR tested.label = 'Regular_traffic' AND row_id % 5 = 0)"""
    assert_same_rows(
        predictions_df.drop("attack_score"), run_sql(expected_sql, data_dir)
    )
    rows = records(predictions_df)
    assert (
        np.mean(
            [
                auc([row for row in rows if row["hidden_label"] == label])
                for label in {row["hidden_label"] for row in rows}
            ]
        )
        > 0.65
    )


def test_new_model_detections_mostly_agree_with_stored_models(spark, data_dir, out):
    detections_df = training.detect_with_new_models(spark, data_dir, out)
    agreement_sql = f"""SELECT avg((old.predicted_class_1 IS NOT DISTINCT FROM new.predicted_class_1)::INT) AS classes,
        avg((old.verdict IS NOT DISTINCT FROM new.verdict)::INT) AS verdicts
        FROM ({load_statement("detect_threats")}) AS old FULL JOIN fresh AS new USING (capture_id, window_start)"""
    assert (
        min(
            run_sql(agreement_sql, data_dir, fresh=detections_df)
            .to_pylist()[0]
            .values()
        )
        > 0.7
    )


def test_proposed_manifests_are_written_in_input_order(spark, small_data_dir, out):
    inputs_df = training.select_model_inputs(spark, small_data_dir, out)
    for model_name, expected_count in (("multiclass", 71), ("binary", 40)):
        selected = values(
            inputs_df.dropna(subset=f"{model_name}_input_no"),
            f"{model_name}_input_no",
            "feature",
        )
        assert (
            list(enumerate(Path(out, f"{model_name}.txt").read_text().splitlines(), 1))
            == selected
            and len(selected) == expected_count
        )


def test_unseen_attacks_are_anomalous(spark, data_dir):
    windows = run_sql(load_statement("stored_windows"), data_dir)
    predictions_by_key = {
        (row["file_id"], row["line_no"]): row
        for row in records(training.fit_anomaly_model(spark, data_dir))
    }
    rows = [
        predictions_by_key[row["file_id"], row["line_no"]]
        for row in windows.to_pylist()
    ]
    assert (
        auc(
            [row for row in rows if row["label"]],
            "anomaly_score",
            lambda row: row["label"] != "Regular_traffic",
        )
        >= 0.85
    )
    points = list(map(tuple, to_feature_matrix(windows)))
    assert (
        len({(point, row["anomaly_score"]) for point, row in zip(points, rows)})
        == len(set(points))
        < len(points)
    )


def test_clusters_are_compact_and_windows_are_assigned_to_nearest_centroid(
    spark, data_dir, out
):
    windows = run_sql(load_statement("stored_windows"), data_dir)
    features = to_feature_matrix(windows)
    scaled_features = (features - features.min(axis=0)) / np.where(
        np.ptp(features, axis=0), np.ptp(features, axis=0), 1
    )
    assignments_by_key = {
        (row["file_id"], row["line_no"]): row
        for row in records(training.cluster_unknown_windows(spark, data_dir, out))
    }
    rows = [
        assignments_by_key[row["file_id"], row["line_no"]]
        for row in windows.to_pylist()
    ]
    cluster_labels, distances = (
        np.array([row[column] for row in rows]) for column in ("cluster_no", "distance")
    )

    centroids = np.array(
        [
            scaled_features[cluster_labels == cluster_no].mean(axis=0)
            for cluster_no in range(6)
        ]
    )
    centroid_distances = np.linalg.norm(
        scaled_features[:, None] - centroids[None], axis=2
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(scaled_features)), cluster_labels]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_labels).mean() >= 0.98
    assert (distances**2).sum() <= 0.6 * (
        (scaled_features - scaled_features.mean(axis=0)) ** 2
    ).sum()
    assert Table(spark, out, "cluster_means").read().count() == 6 * 33


def test_constant_feature_has_zero_explained_variance(spark):
    rows = [
        {"label": "ab"[i % 3 == 0], "pairs_ratio": 0.1, "arp_count": float(i % 3 == 0)}
        for i in range(301)
    ]
    scores_df = explained_variance(
        parse_protocol_lists(
            table(spark, schemas.BASELINE_SCHEMA, rows).repartition(7)
        ),
        ["a", "b"],
    )
    assert values(scores_df.filter("class_score != 0"), "feature", "class_score") == [
        ("arp_count", 1.0)
    ]
