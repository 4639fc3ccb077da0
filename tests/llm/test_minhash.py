import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapwatch.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
    filter_candidate_pairs,
    shingle_sets,
)
from tests.compare import values
from tests.llm import brute_force
from tests.llm.brute_force import replace_random_words, random_words
from tests.llm.builders import documents


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAéÉ\0 \t\x0b\n\x1c\xa0", max_size=40),
        min_size=2,
        max_size=2,
    )
)
def test_hashed_shingle_sets_preserve_sizes_and_overlap(texts):
    (left_hashes, right_hashes), (left_shingles, right_shingles) = shingle_sets(
        pa.array(texts, pa.string()), 5
    ), map(brute_force.shingles, texts)
    assert (
        len(left_hashes),
        len(right_hashes),
        len(np.intersect1d(left_hashes, right_hashes)),
    ) == (len(left_shingles), len(right_shingles), len(left_shingles & right_shingles))


@pytest.mark.parametrize(("similarity", "survivors"), [(0.75, 5_000), (0.4, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, survivors
):
    min_matches = MinHash().least_matches()
    rng = np.random.default_rng(0)
    indices = np.arange(1, 5_001)
    signatures = np.vstack(
        [
            np.zeros(32 * len(min_matches)),
            rng.random((5_000, 32 * len(min_matches))) > similarity,
        ]
    )
    assert (
        len(filter_candidate_pairs(signatures, indices * 0, indices, min_matches)[0])
        == survivors
    )


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    strict = MinHash(miss_probability=1e-9)
    loose = MinHash(miss_probability=1e-2)
    assert (
        strict.bands > loose.bands
        and strict.least_matches()[0] < loose.least_matches()[0]
    )


def test_groups_match_brute_force_with_split_buckets(spark):
    rng = np.random.default_rng(1)
    base_words, other_words, chain_words, long_doc_words = (
        random_words(size, rng) for size in (200, 200, 400, 60_000)
    )
    texts = [
        *(replace_random_words(base_words, 1, rng) for _ in range(60)),
        *(
            replace_random_words(other_words, rng.integers(2, 6), rng)
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)),
        *["a b c d e f g h", "a b c d e f g", "m n o p q r s", "m n o p q r"],
        *[
            "Short  text",
            "short\ntext",
            "short text too",
            "É",
            "é",
            "",
            " \n",
            None,
            None,
        ],
        *[" ".join(long_doc_words), replace_random_words(long_doc_words, 50, rng)],
        *["one of many copies of the same few words"] * 60,
    ]
    texts_by_id = dict(zip((rng.permutation(len(texts)) - 9).tolist(), texts))
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[:3], (None, texts[0])]
    result_df = group_near_duplicates(
        documents(spark, rows), MinHash(block_shingles=8_000)
    )
    expected = brute_force.group_duplicate_texts(texts_by_id) | {
        None: (196, None, True)
    }
    assert sorted(values(result_df, *result_df.columns), key=str) == sorted(
        ((doc_id, *expected[doc_id]) for doc_id, _ in rows), key=str
    )


def test_links_texts_sharing_an_id_and_keeps_first_in_sort_order(spark):
    rows = [
        (1, "apple"),
        (5, "apple"),
        (5, "pear"),
        (9, "pear"),
        (7, "plum"),
        (7, "fig"),
        *[(None, "fig")] * 2,
    ]
    result_df = group_near_duplicates(documents(spark, rows)).filter(
        "doc_id IS NOT NULL"
    )
    assert values(result_df, "doc_id", "component_id") == [
        (1, 1),
        (5, 1),
        (5, 1),
        (7, 7),
        (7, 7),
        (9, 1),
    ]
    deduplicated = values(
        drop_near_duplicates(documents(spark, rows)),
        "coalesce(doc_id, 0)",
        "text",
        "kept",
    )
    assert deduplicated == [
        (0, "fig", "extra"),
        (0, "fig", "extra"),
        (1, "apple", "extra"),
        (7, "fig", "extra"),
    ]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
