import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapwatch.llm import queries
from tapwatch.llm.license_templates import FAMILY_NAMES, NAMES, NOTICES
from tapwatch.llm.licenses import LicenseScanner, scan_licenses
from tapwatch.llm.suffix_automaton import SuffixAutomaton
from tests.compare import read_table, values
from tests.llm import brute_force
from tests.llm.builders import documents

SCANNER = LicenseScanner()
TEXT_FRAGMENTS = [
    "GNU ",
    "general-public ",
    "License",
    " ",
    "cc_",
    "BY.",
    "MIT\n",
    "apache ",
    "é",
    "the ",
]


def find_notices(text):
    return [
        finding for finding in SCANNER.scan(text)[1] if finding.template >= len(NAMES)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_matching_suffixes(sequences, text):
    expected = {
        end: end - start
        for end in range(len(text) + 1)
        for start in reversed(range(end))
        if any(text[start:end] in sequence for sequence in sequences)
    }
    assert {
        end: length
        for end, length, _ in SuffixAutomaton(sequences).matching_statistics(text)
    } == expected


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_finds_all_occurrences_of_license_family_names(fragments):
    n_words, findings = SCANNER.scan("".join(fragments))
    matches = [
        (finding.start, finding.label)
        for finding in findings
        if finding.template < len(FAMILY_NAMES)
    ]
    assert (n_words, matches) == brute_force.find_phrase_matches(
        "".join(fragments), FAMILY_NAMES
    )


@pytest.mark.parametrize(
    ("label", "text"), NOTICES, ids=[label for label, _ in NOTICES]
)
def test_distinguishes_similar_notices_even_when_repeated(label, text):
    assert [
        (finding.label, finding.coverage)
        for finding in find_notices(f"code {text} {text}")
    ] == [(label, 1.0)] * 2


def test_matches_are_chained_across_edits_but_not_across_long_gaps():
    notice = dict(NOTICES)["mit"]
    (finding,) = find_notices(
        "x = 1 # "
        + notice.replace("any person", "every friend of Example Corp").replace(
            "\n", "\n#"
        )
    )
    assert (finding.label, finding.start) == ("mit", 2) and 0.9 < finding.coverage < 1
    words = notice.split()
    assert not find_notices(
        (" other" * 50 + " ").join(
            " ".join(words[i : i + 20]) for i in range(0, len(words), 20)
        )
    )


def test_handles_null_empty_long_and_duplicate_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 100_000 + "CC BY-NC"),
        (None, "MIT license"),
        (None, "MIT license"),
    ]
    assert values(
        scan_licenses(documents(spark, rows)), "n_words", "licenses.label", "score"
    ) == [
        *[(0, [], "extra")] * 2,
        *[(2, ["mit"], "extra")] * 2,
        (100_003, ["cc-by", "cc-by-nc"], "extra"),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_corpus_license_report_matches_brute_force(spark, data_dir):
    expected = []
    for row in read_table(data_dir, "documents").to_pylist():
        n_words, matches = brute_force.find_phrase_matches(row["text"], FAMILY_NAMES)
        offset_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(matches),
                *offset_range,
                ",".join(sorted({label for _, label in matches})),
            )
        )
    report_df = queries.license_report(spark, data_dir)
    assert values(report_df, *report_df.columns[:6]) == sorted(expected)
