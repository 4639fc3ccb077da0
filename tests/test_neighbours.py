from collections import Counter

import numpy as np
import pytest

from tapwatch.operators.neighbours import assign_cells, find_nearest_neighbours
from tapwatch.operators.relational import create_local_df
from tapwatch.plans import training
from tapwatch.plans.sql import load_statement
from tests.compare import to_feature_matrix, read_table, records, run_sql, values


def distances(queries, points):
    return np.linalg.norm(queries[:, None] - points[None], axis=2)


def build_vector_tables(spark, queries, points):
    return (
        create_local_df(spark, zip(queries.tolist()), {"vector": "array<double>"}),
        create_local_df(
            spark,
            enumerate(points.tolist()),
            {"point_id": "bigint", "vector": "array<double>"},
        ),
    )


@pytest.mark.parametrize(
    ("probes", "slack", "block_size"), [(10, 1.0, 30), (8, 1.25, 20_000)]
)
def test_neighbours_are_within_tolerance_and_exact_when_all_cells_are_probed(
    spark, probes, slack, block_size
):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(0, 0.001, (200, 5)), rng.uniform(-1, 1, (400, 5))])
    queries = np.vstack(
        [
            rng.normal(0, 0.002, (100, 5)),
            rng.uniform(-3, 3, (100, 5)),
            points[:3],
            rng.normal(500, 1, (40, 5)),
        ]
    )
    neighbours_df = find_nearest_neighbours(
        *build_vector_tables(spark, queries, points), probes, block_size
    )
    rows_by_vector = {tuple(row["vector"]): row for row in records(neighbours_df)}
    for query, dists in zip(queries, distances(queries, points)):
        row = rows_by_vector[tuple(query)]
        assert row["distance"] == pytest.approx(dists[row["point_id"]])
        assert row["distance"] <= slack * dists.min() + 1e-12


def test_comparison_count_scales_linearly_with_input_size(spark):
    def count_comparisons(count):
        probes, points = assign_cells(
            *build_vector_tables(
                spark, *np.random.default_rng(2).uniform(size=(2, count, 8))
            )
        )
        cell_sizes = Counter(values(points, "cell"))
        return sum(cell_sizes[cell] for cell in values(probes, "cell"))

    assert count_comparisons(10_000) < 12 * count_comparisons(1_000)


def test_every_stored_window_has_approximate_nearest_baseline_neighbour(
    spark, data_dir
):
    baseline = read_table(data_dir, "baseline_windows")
    windows = run_sql(load_statement("stored_windows"), data_dir)
    ranges = np.ptp(to_feature_matrix(baseline), axis=0)
    ranges[ranges == 0] = 1
    index_by_row_id = {
        row_id: index for index, row_id in enumerate(baseline["row_id"].to_pylist())
    }
    actual = {
        (row["file_id"], row["line_no"]): row
        for row in records(training.nearest_baseline_windows(spark, data_dir))
    }
    assert len(actual) == windows.num_rows
    distance_matrix = distances(
        to_feature_matrix(windows) / ranges, to_feature_matrix(baseline) / ranges
    )
    for window, dists in zip(windows.to_pylist(), distance_matrix):
        row = actual[window["file_id"], window["line_no"]]
        index = index_by_row_id[row["neighbour_row_id"]]
        assert row["neighbour_label"] == baseline["label"][index].as_py()
        assert (
            row["distance"] == pytest.approx(dists[index])
            and row["distance"] <= 1.25 * dists.min() + 1e-12
        )
