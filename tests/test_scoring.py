"""Tests for feature encoding, scaling, models and decision rules."""

import math

import numpy as np
import pytest

from tapwatch import Settings, schemas
from tapwatch.operators import encoding, evaluation, scoring
from tapwatch.operators.features import window_features
from tapwatch.operators.relational import create_local_df
from tapwatch.operators.scaling import (
    Bounds,
    feature_bounds,
    scale_with_fixed_bounds,
    scale_per_group,
)
from tapwatch.operators.scoring import Detector
from tapwatch.session import stage
from tapwatch.sources import models
from tapwatch.sources.models import DenseNetwork, Layer, ModelError
from tests.builders import packet, packets, table
from tests.compare import assert_same_rows, records, values

FEATURES = (
    "arp_count",
    "ssh_count",
    "protocol_1_TCP",
    "protocol_2_ARP",
    "protocol_2_NEW",
    "no_such_feature",
)


def stored(spark, *rows):
    return encoding.parse_protocol_lists(
        table(
            spark,
            schemas.BASELINE_SCHEMA,
            [{"row_id": row_id, **row} for row_id, row in enumerate(rows)],
        )
    )


def identity_network(name, *inputs):
    return DenseNetwork(
        name, inputs, (Layer("linear", np.eye(len(inputs)), np.zeros(len(inputs))),)
    )


@pytest.fixture(scope="module")
def baseline(spark):
    return stored(
        spark,
        {"arp_count": 10.0, "ssh_count": 3.0, "top_5_protocols": "['TCP', 'ARP']"},
        {"arp_count": 20.0, "ssh_count": 3.0, "top_5_protocols": "['TCP']"},
    )


def test_protocol_list_formats_encode_identically(spark):
    formats = [
        "['TCP', 'arp']",
        "['TCP' 'arp']",
        "[TCP,arp]",
        " [ 'TCP'\r\n 'arp' , '']",
    ]
    expected = [
        "protocol_1_TCP",
        "protocol_2_arp",
        *(f"protocol_{n}_" for n in (3, 4, 5)),
        *(f"i_protocol_{n}_" for n in range(1, 6)),
    ]
    encoded_df = encoding.with_indicators(
        stored(spark, *({"top_5_protocols": text} for text in formats))
    )
    assert values(encoded_df, "indicators") == [expected] * len(formats)


def test_null_and_non_finite_values_are_filled_with_zero(spark):
    arp_counts = (None, math.nan, math.inf, -math.inf, -2.5)
    df = stored(spark, *({"arp_count": count} for count in arp_counts))
    assert values(encoding.fill_missing(df), "arp_count") == [-2.5, 0, 0, 0, 0]
    assert values(
        df.withColumn("raw", encoding.feature_vector(["arp_count"])), "raw[0]"
    ) == [-2.5, 0, 0, 0, 0]


def test_one_hot_encode_handles_special_characters_and_case_collisions(spark, tmp_path):
    df = stored(
        spark,
        *({"top_5_protocols": name} for name in ("TCP", "tcp", "_WS.MALFORMED", "a`b")),
    )
    encoding.one_hot_encode(df, ["row_id"]).write.parquet(str(tmp_path / "wide"))
    rows = records(spark.read.parquet(str(tmp_path / "wide")).orderBy("row_id"))
    active_columns = [
        [name for name, value in row.items() if name.startswith("protocol_1") and value]
        for row in rows
    ]
    assert active_columns == [
        ["protocol_1_TCP"],
        ["protocol_1_tcp#2"],
        ["protocol_1__WS.MALFORMED"],
        ["protocol_1_a`b"],
    ]
    assert {sum(list(row.values())[34:]) for row in rows} == {10}


def test_one_hot_encode_handles_thousands_of_indicators(spark):
    df = stored(
        spark, *({"top_5_protocols": f"A{n} B{n} C{n} D{n} E{n}"} for n in range(1_039))
    )
    assert len(encoding.one_hot_encode(df, ["row_id"]).columns) == 34 + 5_200


def test_indicator_is_constant_only_if_set_in_every_row(baseline):
    bounds = {
        row[0]: row[1:]
        for row in values(
            feature_bounds(baseline), "feature", "min_value", "max_value", "is_constant"
        )
    }
    assert (bounds["protocol_1_TCP"], bounds["protocol_2_ARP"]) == (
        (1, 1, True),
        (0, 1, False),
    )


def test_scale_per_group_refits_on_baseline_plus_each_group(spark, baseline):
    windows_df = stored(
        spark,
        {
            "label": "a",
            "arp_count": 15.0,
            "ssh_count": 3.0,
            "top_5_protocols": "TCP ARP",
        },
        {
            "label": "b",
            "arp_count": 15.0,
            "ssh_count": 3.0,
            "top_5_protocols": "TCP ARP",
        },
        {
            "label": "b",
            "arp_count": 50.0,
            "ssh_count": 7.0,
            "top_5_protocols": "UDP NEW",
            "row_id": 1_000_000,
        },
    )
    bounds = Bounds.fit(baseline, FEATURES)
    refitted = values(
        scale_per_group(windows_df, bounds, "label", "row_id"), "row_id", "inputs"
    )
    assert [inputs for _, inputs in refitted] == [
        [0.5, 0, 0, 1, 0, 0],
        [0.125, 0, 1, 1, 0, 0],
        [1, 1, 0, 0, 1, 0],
    ]
    assert values(scale_with_fixed_bounds(windows_df, bounds), "row_id", "inputs")[2][
        1
    ] == [4, 4, -1, 0, 1, 0]


def test_scale_per_group_uses_group_bounds_when_baseline_is_empty(spark):
    windows_df = stored(
        spark, {"label": "a", "arp_count": 5.0}, {"label": "a", "arp_count": 7.0}
    )
    scaled_df = scale_per_group(
        windows_df, Bounds.fit(stored(spark), ["arp_count"]), "label", "row_id"
    )
    assert values(scaled_df, "inputs") == [[0], [1]]


def test_manifest_parsing_normalizes_names_and_preserves_order(spark, tmp_path):
    text = "protocol_1_'TCP' \r\n\r\nclass2\r\nARP_count\r\ni_protocol_5_\r\nprotocol_6_X\r\narp_count"
    (tmp_path / "binary.txt").write_bytes(text.encode())
    manifests_df = models.model_manifests(
        create_local_df(
            spark, [("binary", text)], {"model_name": "string", "manifest": "string"}
        )
    )
    assert values(manifests_df, "input_no", "feature", "kind") == [
        (1, "protocol_1_TCP", "indicator"),
        (2, "ARP_count", "unknown"),
        (3, "i_protocol_5_", "indicator"),
        (4, "protocol_6_X", "unknown"),
        (5, "arp_count", "number"),
    ]
    file_inputs = models.load_inputs(
        models.read_manifests(spark, str(tmp_path)), "binary"
    )
    assert file_inputs == (
        "protocol_1_TCP",
        "arp_count",
        "i_protocol_5_",
        "protocol_6_X",
        "arp_count",
    )


def test_dense_network_matches_expected_predictions_after_round_trip(spark):
    hidden = Layer("relu", np.array([[1.0, -1.0], [2.0, 0.5]]), np.array([0.0, 0.25]))
    network = DenseNetwork(
        "n",
        ("a", "b"),
        (hidden, Layer("softmax", np.array([[1.0, 0.0], [0.0, 5000.0]]), np.zeros(2))),
    )
    (reloaded,) = models.load_networks(models.networks_to_df(spark, [network]), ["n"])
    expected = [[math.e / (math.e + 1), 1 / (math.e + 1)], [0, 1]]
    assert reloaded.inputs == ("a", "b")
    assert np.allclose(reloaded.predict(np.array([[1.0, 0.0], [0.0, 0.0]])), expected)


@pytest.mark.parametrize(
    ("layers", "complaint"),
    [
        ([("relu", [[1.0]], [0.0])], "takes 1 inputs, but its manifest names 2"),
        (
            [("relu", [[1.0], [1.0]], [0.0])] * 2,
            "layer 2: takes 2 inputs, but the layer before gives 1",
        ),
        ([("relu", [[1.0], [1.0]], [0.0, 0.0])], "do not fit a bias"),
        ([("relu", [[1.0], [1.0, 2.0]], [0.0])], "not rectangular"),
        ([("relu", [[1.0], [None]], [0.0])], "non-finite"),
        ([("swish", [[1.0], [1.0]], [0.0])], "unknown activation"),
        ([], "no layers"),
    ],
)
def test_load_networks_rejects_invalid_model(spark, layers, complaint):
    with pytest.raises(ModelError, match=complaint):
        models.load_networks(
            create_local_df(
                spark, [("binary", "a\nb\n", layers)], schemas.STORED_MODEL_SCHEMA
            ),
            ["binary"],
        )


def test_model_outputs_must_match_classes(spark):
    bounds = Bounds(("a", "b"), (0.0, 0.0), (1.0, 1.0))
    with pytest.raises(ModelError, match="multiclass has 2 outputs, but needs 3"):
        Detector(
            identity_network("m", "a", "b"),
            identity_network("b", "a"),
            dict.fromkeys("xyz", ""),
            bounds,
        )
    with pytest.raises(ModelError, match="numbered from 0"):
        scoring.load_classes(
            create_local_df(
                spark, [("x", 0, ""), ("y", 2, "")], schemas.THREAT_CLASS_SCHEMA
            )
        )


def test_scores_are_rounded_before_ranking(spark):
    bounds = Bounds(tuple("abcd"), (0.0,) * 4, (1.0,) * 4)
    detector = Detector(
        identity_network("m", *"abc"),
        identity_network("b", "d"),
        dict.fromkeys(["Docker", "Hydra", "Exploit"], ""),
        bounds,
    )
    cases = [
        ([0.496, 0.504, 0.0, 0.25], ("Docker", "Hydra", 0.5, 0.5, 0.25, "normal")),
        ([0.001, 0.003, 0.996, 0.5], ("Exploit", "Docker", 1.0, 0.0, 0.5, "equivocal")),
        ([0.0, 0.875, 0.125, 0.75], ("Hydra", "Exploit", 0.88, 0.12, 0.75, "attack")),
    ]
    scaled_df = create_local_df(
        spark,
        [(n, case[0]) for n, case in enumerate(cases)],
        {"n": "int", "inputs": "array<float>"},
    )
    assert [
        row[1:]
        for row in values(
            scoring.predict(scaled_df, detector), "n", *schemas.PREDICTION_COLUMNS
        )
    ] == [case[1] for case in cases]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(), "normal equivocal equivocal attack"),
        (
            Settings(normal_below=0.47, attack_above=0.47),
            "equivocal attack attack attack",
        ),
    ],
)
def test_score_at_either_threshold_is_equivocal(spark, settings, expected):
    scores_df = create_local_df(
        spark, enumerate([0.47, 0.48, 0.52, 0.53]), {"n": "int", "score": "double"}
    )
    verdicts = values(
        scores_df.withColumn("verdict", scoring.verdict("score", settings)),
        "n",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == expected.split()


def test_long_traffic_gap_matches_per_window_scoring_and_is_logged(spark, caplog):
    times = [0, 30, 31, 120, 8 * 86_400 + 120]
    packets_df = packets(
        spark,
        [*map(packet, times), *(packet(time, capture_id=2) for time in (0, 30, 90))],
    )
    windows_df = stage(window_features(packets_df))
    inputs = ("all_packets_count", "protocol_1_")
    bounds = Bounds(inputs, (-1.0, 0.0), (0.0, 0.0))
    detector = Detector(
        identity_network("m", *inputs),
        identity_network("b", inputs[0]),
        {"busy": "", "quiet": ""},
        bounds,
    )
    expected_df = scoring.predict(
        scoring.scale_captures(windows_df, detector), detector
    )
    actual_df = scoring.predict_captures(windows_df, detector)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(
        *(
            df.select(*schemas.WINDOW_KEY, *schemas.PREDICTION_COLUMNS)
            for df in (actual_df, expected_df)
        )
    )
    assert caplog.messages == ["capture 1 is silent for 8 days; check its timestamps"]


def test_input_importance_matches_hand_computed_values(spark):
    bounds = Bounds(tuple("abcd"), (0.0,) * 4, (1.0,) * 4)
    detector = Detector(
        identity_network("m", *"abc"),
        identity_network("b", "d"),
        dict.fromkeys("xyz", ""),
        bounds,
    )
    # The second row ties after rounding and resolves to the first class. Its attack score is equivocal.
    rows = [
        [0.75, 0.25, 0, 0.75],
        [0.496, 0.504, 0, 0.5],
        [0.25, 0.75, 0, 0.25],
        [1, 0, 0, 0],
    ]
    scaled_df = create_local_df(
        spark, [[row] for row in rows], {"inputs": "array<float>"}
    )
    importance_df = evaluation.input_importance(scaled_df, detector)
    assert values(
        importance_df, "model_name", "input_no", "changed_rows", "changed_share"
    ) == [
        ("binary", 1, 2, 0.5),
        ("multiclass", 1, 2, 0.5),
        ("multiclass", 2, 1, 0.25),
        ("multiclass", 3, 0, 0.0),
    ]


def test_reports_missing_model_inputs(spark, baseline):
    detector = Detector(
        identity_network("m", *FEATURES),
        identity_network("b", "arp_count"),
        dict.fromkeys(FEATURES, ""),
        Bounds.fit(baseline, FEATURES),
    )
    assert scoring.find_missing_inputs(baseline, detector) == [
        "protocol_2_NEW",
        "no_such_feature",
    ]
    assert scoring.find_missing_inputs(
        stored(spark, {"top_5_protocols": "TCP NEW"}), detector
    ) == ["no_such_feature"]
