import math

import numpy as np

from tapwatch.llm.embedding_dedup import HyperplaneLsh, find_near_duplicate_vectors
from tests.compare import values
from tests.llm import brute_force
from tests.llm.builders import embeddings


def test_links_and_components_match_brute_force_with_split_buckets(spark):
    rng = np.random.default_rng(0)
    centre, duplicate = rng.normal(size=(2, 16))
    vectors = [
        *(centre + rng.normal(0, 0.3, (120, 16))),
        *rng.normal(size=(100, 16)),
        *(
            [math.cos(step * 0.3), math.sin(step * 0.3), *[0] * 14]
            for step in range(8)
            for _ in range(2)
        ),
        *[duplicate] * 40,
        duplicate * 3,
    ]
    valid_rows = [
        (int(vec_id), vector, i % 2)
        for i, (vec_id, vector) in enumerate(zip(rng.permutation(277), vectors))
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None, *duplicate[1:]],
        [math.nan, *duplicate[1:]],
        [math.inf] * 16,
        [*duplicate, 0.0],
    ]
    unmatched_rows = [
        *((1_000 + n, vector, 0) for n, vector in enumerate(edge_cases)),
        (2_000, duplicate, None),
        (2_001, duplicate, None),
    ]
    rows = [*valid_rows, *valid_rows[:2], *unmatched_rows, (None, duplicate, 0)]

    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), within="label", block_rows=12
    )
    expected = brute_force.group_duplicate_vectors(valid_rows)
    assert 50 < sum(n_links > 0 for n_links, _, _ in expected.values()) < 200
    assert sorted(values(result_df, *result_df.columns), key=str) == sorted(
        ((vec_id, *expected.get(vec_id, (0, vec_id, True))) for vec_id, _, _ in rows),
        key=str,
    )


def test_long_lsh_keys_find_pairs_at_similarity_threshold():
    lsh = HyperplaneLsh(0.93, 1e-5, width=32, bits=20, seed=0)
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(500, 32, 2)))[0].transpose(2, 0, 1)
    left_sketches = lsh.sketch(base)
    right_sketches = lsh.sketch(0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal)
    assert (lsh.keys(left_sketches) == lsh.keys(right_sketches)).any(axis=1).all()
    assert (
        np.unpackbits(left_sketches ^ right_sketches, axis=1).sum(axis=1).max()
        <= lsh.most_flips()
    )


def test_rows_with_duplicate_id_use_max_vector(spark):
    rows = [
        (1, [0.0, 1.0], 0),
        (2, [1.0, 0.0], 0),
        (5, [0.0, 1.0], 0),
        (5, [1.0, 0.1], 0),
    ]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows), within="label")
    assert values(result_df, "vec_id", "n_links", "component_id") == [
        (1, 0, 1),
        (2, 1, 2),
        (5, 1, 2),
        (5, 1, 2),
    ]


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(embeddings(spark, []), within="label").collect()
        == []
    )
