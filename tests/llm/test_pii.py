"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import random

from tapwatch.llm import queries
from tapwatch.llm.pii import find_personal_data
from tests.compare import read_table, records, values
from tests.llm import brute_force
from tests.llm.builders import documents


def collect_pii_spans(spark, texts):
    result_df = find_personal_data(documents(spark, list(enumerate(texts))))
    return [
        row["spans"] for row in records(result_df.orderBy("doc_id").select("spans"))
    ]


def test_core_spans_match_reference_patterns(spark):
    choices = random.Random(0).choices
    fragments = [
        *"@.-+ (1_é😀\n",
        "a",
        "b.c",
        "255",
        "256.",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-",
        "0000",
    ]
    texts = [
        *("".join(choices(fragments, k=25)) for _ in range(400)),
        *[
            "a@b.c_d@e.f",
            "0000000000001.2.3.4",
            "1.2.3.99999999999999999999",
            "4111-1111-1111-1112",
            "",
            None,
        ],
        "😀 a@b.co " * 2_000,
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        core_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in queries.CORE_KINDS
        ]
        assert core_spans == brute_force.find_core_spans(text)
        assert all(text[span["start"] : span["end"]] == span["value"] for span in spans)


def test_long_repetitive_text_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1",
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
    ]
    assert [
        [span["end"] for span in spans] for spans in collect_pii_spans(spark, texts)
    ] == [[], [], [], [200_003]]


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "my SSN is 078-05-1120": [("ssn", 0.7)],
        "part 078-05-1120": [],
        "SSN 000-05-1120": [],
        "Call (555) 010-4477": [("local_phone", 0.6)],
        "(555) 010-4477": [],
        "4111111111111111": [("card", 0.7)],
        "Visa: 4111111111111111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.5)],
        "visa" + " " * 60 + "4111111111111111": [("card", 0.7)],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_rows_and_other_columns_pass_through(spark):
    result_df = find_personal_data(
        documents(spark, [(None, "a@b.co"), (None, "a@b.co")])
    )
    assert (
        values(result_df, "doc_id", "size(spans)", "score") == [(None, 1, "extra")] * 2
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_corpus_pii_report_matches_brute_force(spark, small_data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(small_data_dir, "documents").to_pylist()
    }
    for row in records(queries.personal_data(spark, small_data_dir)):
        spans = brute_force.find_core_spans(texts.pop(row["doc_id"]))
        assert row["base_sha256"] == brute_force.sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in queries.CORE_KINDS
        )
    assert not texts
