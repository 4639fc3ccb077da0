"""Tests for the corpus pipeline, using a synthetic corpus with injected data quality issues."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import (
    COLUMNS,
    STAGES,
    drop_boilerplate_lines,
    keep_known_languages,
    run,
)
from tapwatch.session import scratch_folder, stage
from tests.compare import records, values
from tests.llm.brute_force import random_words
from tests.llm.builders import with_conflicting_columns, documents

FOOTER = "subscribe to our newsletter for more stories"


@pytest.fixture(scope="module")
def outputs(spark):
    """Return output rows by stage name. Conflicting columns and edge-case rows are added to each stage's input."""
    rng = np.random.default_rng(0)
    bodies = [" ".join(random_words(20_000 if n == 9 else 80, rng)) for n in range(40)]
    rows = [
        *(
            (n, f"{bodies[n]}\n{FOOTER}" if n < 6 else bodies[n], "en", f"s{n % 3}")
            for n in range(40)
        ),
        *((100 + n, "да нет " * (n + 5) + "ты" * n, "ru", "s3") for n in range(10)),
        (50, bodies[10], "en", "s0"),
        (51, bodies[11] + " indeed", "en", "s0"),
        (12, bodies[12], "en", "s0"),
        (52, FOOTER + "\n" + FOOTER, "en", "s0"),
    ]
    edge_cases_df = documents(
        spark, [(None, None), (None, ""), (60, "12 34"), (60, "12 34")]
    )
    docs_df = documents(spark, rows)
    rows_by_stage = {}
    for name, transform in STAGES:
        docs_df = stage(
            transform(
                spark, with_conflicting_columns(docs_df).unionByName(edge_cases_df), ""
            )
        )
        rows_by_stage[name] = records(docs_df)
    return rows_by_stage


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_but_last_stage_return_document_columns(outputs):
    assert all(list(outputs[name][0]) == COLUMNS for name, _ in STAGES[:-1])


def test_only_documents_without_a_language_are_rejected(outputs):
    assert set(ids(outputs["language_id"])) == {
        *range(40),
        *range(100, 110),
        50,
        51,
        52,
    }


def test_line_dedup_keeps_recurring_line_in_one_document(outputs):
    rows = outputs["line_dedup"]
    assert sum(FOOTER in (row["text"] or "") for row in rows) == 1 and set(
        range(40)
    ) <= set(ids(rows))
    assert (
        all(row["n_chars"] == len(row["text"]) for row in rows if row["text"])
        and ids(rows)[None] == 2
    )


def test_near_dedup_keeps_one_document_per_group(outputs):
    id_counts = ids(outputs["minhash_near_dedup"])
    assert [id_counts[doc_id] for doc_id in (*range(40), 60, 50, 51, None)] == [
        1
    ] * 41 + [0, 0, 4]


def test_mixing_upsamples_documents_and_every_row_is_encoded(outputs):
    mixed_counts = ids(outputs["source_mixing"])
    encoded_rows = outputs["bpe_encoding"]
    assert (
        set(mixed_counts.values()) == {1, 2} | {mixed_counts[60]}
        and None not in mixed_counts
    )
    assert ids(encoded_rows) == mixed_counts + Counter({None: 2, 60: 2})
    assert all(
        row["n_tokens"] == len(row["ids"])
        and bool(row["ids"]) == (row["doc_id"] is not None)
        for row in encoded_rows
    )


def test_shared_long_line_is_deduplicated_unless_texts_are_near_duplicates(spark):
    rng = np.random.default_rng(2)
    quote, first_intro, second_intro, body, title = (
        " ".join(random_words(size, rng)) for size in (60, 40, 40, 90, 9)
    )
    near_duplicates = [f"{title}\n{body}", f"{title.upper()}\n{body}\nindeed"]
    input_df = documents(
        spark,
        list(
            enumerate(
                [
                    f"{first_intro}\n{quote}",
                    f"{second_intro}\n{quote}",
                    *near_duplicates,
                ]
            )
        ),
    )
    texts = [
        text
        for _, text in values(
            drop_boilerplate_lines(spark, input_df, ""), "doc_id", "text"
        )
    ]
    assert sum(quote in text for text in texts) == 1 and texts[2:] == near_duplicates


def test_language_filter_keeps_documents_with_letters_when_corpus_is_unlabelled(spark):
    assert values(
        keep_known_languages(
            spark, documents(spark, [(1, "text"), (2, "42"), (3, None)]), ""
        ),
        "doc_id",
    ) == [1]


def test_run_applies_all_stages_and_cleans_up_intermediate_tables(spark, tmp_path):
    text = " ".join(random_words(40, np.random.default_rng(1)))
    documents(spark, [(1, text), (2, text), (3, "42")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scratch_dir = Path(scratch_folder(spark, "probe").removeprefix("file:")).parent
    existing_markers = set(scratch_dir.rglob("_SUCCESS"))
    assert set(values(run(spark, str(tmp_path)), "doc_id", "n_tokens > 0")) == {
        (1, True)
    }
    assert len(set(scratch_dir.rglob("_SUCCESS")) - existing_markers) == 1


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
