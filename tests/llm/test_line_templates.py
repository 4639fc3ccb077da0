"""Tests for dropping recurring lines. All names and log lines are synthetic."""

import numpy as np
import pytest

from tapwatch.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.compare import records, values
from tests.llm.brute_force import random_words, find_recurring_lines
from tests.llm.builders import documents


def test_templates_are_generalised_and_only_recurring_ones_dropped(spark):
    rng = np.random.default_rng(0)
    bodies = [" ".join(random_words(size, rng)) for size in (9, 9, 9, 30_000)]
    posts = [
        f"{body}\nPosted by {name} on 2024-03-0{n} in the forum\n\n1 2 {n}\nReply\n"
        f"  seen twice {n // 2 * 'not '}at most "
        for n, (body, name) in enumerate(zip(bodies, ("ann", "bo", "cy", "di")))
    ]
    unchanged_texts = [
        None,
        "",
        "\n \n",
        "said over and over in one text\n" * 5,
        *["a text with five exact copies"] * 5,
    ]
    rows = [
        *enumerate(posts),
        (0, posts[0]),
        *((None, text) for text in unchanged_texts),
    ]
    actual = records(drop_recurring_lines(documents(spark, rows)))

    assert sorted(
        (row["text"] for row in actual if row["doc_id"] is None), key=str
    ) == sorted(unchanged_texts, key=str)
    assert len(actual) == len(rows) and {row["size"] for row in actual} == {"extra"}
    for row in (row for row in actual if row["doc_id"] is not None):
        lines = posts[row["doc_id"]].split("\n")
        assert row["text"] == "\n".join(lines[:1] + lines[2:])
        assert row["dropped"] == [
            {
                "line_no": 1,
                "template": "Posted by <*> on <*> in the forum",
                "n_documents": 4,
            }
        ]


def test_dropped_lines_match_brute_force(spark):
    rng = np.random.default_rng(2)
    templates = [
        random_words(size, rng)
        for size in (1, 3, 2, 3, 4, 4, 6, 9, 15, 60, *rng.integers(4, 20, 50))
    ]
    weights = 1 / np.arange(1, len(templates) + 1)

    def render_template(template):
        name = random_words(1, rng) if len(template) > 3 else template[2:3]
        return " ".join(
            [
                *template[:2],
                *name,
                *template[3:],
                *[f"#{rng.integers(99)}"] * (len(template) > 5),
            ]
        )

    def generate_text():
        lines = [
            render_template(templates[i])
            for i in rng.choice(len(templates), 4, p=weights / weights.sum())
        ]
        return "\n".join(rng.permutation([*lines, "", " ".join(random_words(12, rng))]))

    texts = [generate_text() for _ in range(70)]
    expected = find_recurring_lines(texts)
    assert 100 < sum(map(len, expected.values())) < 4 * len(texts)
    rows = list(enumerate(texts + texts[:10]))
    actual = values(
        drop_recurring_lines(documents(spark, rows)), "doc_id", "dropped.line_no"
    )
    assert actual == [(doc_id, expected[text]) for doc_id, text in rows]


def test_keep_one_retains_recurring_line_in_one_document(spark):
    rows = [(n, f"own{'x' * n}\nall of them end in this line") for n in range(4)]
    assert values(
        drop_recurring_lines(documents(spark, rows), keep_one=True), "size(dropped)"
    ) == [0, 1, 1, 1]


def test_drops_long_line_shared_by_two_distinct_texts(spark):
    rng = np.random.default_rng(3)
    long_line, shorter_line, duplicate_text = (
        " ".join(random_words(size, rng)) for size in (51, 50, 80)
    )
    texts = [f"{prefix}\n{long_line}\n{shorter_line}" for prefix in ("one", "other")]
    input_df = documents(spark, list(enumerate([*texts, duplicate_text] * 2)))
    actual = values(drop_recurring_lines(input_df), "doc_id", "text")
    assert actual == list(
        enumerate(
            [f"one\n{shorter_line}", f"other\n{shorter_line}", duplicate_text] * 2
        )
    )
    texts_with_long_line = [
        text
        for text in values(drop_recurring_lines(input_df, keep_one=True), "text")
        if long_line in text
    ]
    assert texts_with_long_line in ([text] * 2 for text in texts)


def test_splitting_oversized_leaf_preserves_results(spark):
    rng = np.random.default_rng(1)
    rare_suffixes = [" ".join(random_words(5, rng)) for _ in range(30)]
    lines = [
        *(
            f"The user {name} logged in from the office"
            for name in random_words(200, rng)
        ),
        *(
            f"The user {name} {suffix}"
            for suffix in rare_suffixes
            for name in random_words(3, rng)
        ),
        *(f"The user {' '.join(random_words(6, rng))}" for _ in range(100)),
        *(f"The user {' '.join(rng.choice(list('abcdef'), 6))}" for _ in range(100)),
    ]
    input_df = documents(spark, list(enumerate(lines)))
    unsplit_result, split_result = (
        values(
            drop_recurring_lines(input_df, TemplateTree(block_tokens=tokens)),
            "doc_id",
            "text",
            "dropped.template",
        )
        for tokens in (10**9, 30_000)
    )
    assert unsplit_result == split_result
    assert [text for _, text, _ in unsplit_result[:390]] == [""] * 290 + lines[290:390]


def test_handles_empty_input_and_rejects_invalid_tree_config(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="leading token"):
        TemplateTree(leading_tokens=0)
