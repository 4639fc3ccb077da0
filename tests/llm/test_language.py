"""Tests for language identification. The small test cases use synthetic languages."""

import random
import zlib

import pytest

from tapwatch.llm import queries
from tapwatch.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    select_smallest_hashes,
)
from tapwatch.operators.relational import create_local_df
from tests.compare import read_table, records, values
from tests.llm.builders import documents

SYLLABLES = {
    "da": "ka lo mi nu sø",
    "sv": "ka lo mi nu sö",
    "ru": "да не то вы мы",
    "xx": "zur gah pek wif yob",
}


def generate_text(language, seed):
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices(SYLLABLES[language].split(), k=3)) for _ in range(20)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    noise_rows = [
        (1, None, "fi"),
        (2, "123", "hu"),
        (3, "unlabelled", None),
        *[rows[0]] * 100,
    ]
    return fit_language_model(documents(spark, rows + noise_rows), max_examples=80)


def test_similar_languages_share_family_and_get_pairwise_classifier(model):
    assert (model.families, list(model.pair_machines)) == (
        [["da", "sv"], ["ru"], ["xx"]],
        [("da", "sv")],
    )
    assert all(
        model.predict(generate_text(language, seed))[0] == language
        for language in SYLLABLES
        for seed in range(50, 90)
    )


def test_ties_are_broken_alphabetically(model):
    zero_weights = model.family_machines[0] * 0
    tied_model = LanguageModel(
        model.families, [zero_weights] * 3, {("da", "sv"): zero_weights}
    )
    assert tied_model.predict(generate_text("ru", 1)) == ("da", 0.25)


def test_long_text_is_not_truncated(model):
    assert (
        model.predict(generate_text("xx", 1) + " " + generate_text("ru", 2) * 5_000)[0]
        == "ru"
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + ² 😀",
        "漢字だけの文章です",
        generate_text("sv", 99),
        generate_text("sv", 99),
    ]
    input_df = documents(spark, [(None, text, "ru") for text in texts])
    predictions = dict(
        values(
            identify_languages(input_df, model),
            "text",
            "array(lang_pred, string(score))",
        )
    )
    assert [predictions[text] for text in texts[:3]] == [
        ["und", "0.0"]
    ] * 3 and predictions[texts[3]][0] in SYLLABLES
    assert (
        values(filter_by_language_score(input_df, model), "text", "score")
        == [(texts[-1], "extra")] * 2
    )


def test_sample_contains_smallest_hashes_per_language(spark):
    rng = random.Random(0)
    sizes = {"common": 20_000, "exact": 1_500, "rare": 7}
    hashes_by_language = {
        language: [rng.getrandbits(64) - 2**63 for _ in range(size)]
        for language, size in sizes.items()
    }
    hashes_by_language["rare"] += [-(2**63), -1, 0, 2**63 - 1]
    rows = [
        (language, hash_value)
        for language, hashes in hashes_by_language.items()
        for hash_value in hashes
    ]
    sample_df = select_smallest_hashes(
        create_local_df(spark, rows, {"lang": "string", "draw": "long"}), 1_500
    )
    assert sorted(values(sample_df, "lang", "draw")) == [
        (language, hash_value)
        for language, hashes in hashes_by_language.items()
        for hash_value in sorted(hashes)[:1_500]
    ]


def test_fit_with_zero_or_one_language(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert (
        empty_model.predict("text") == ("und", 0.0)
        and identify_languages(documents(spark, []), empty_model).collect() == []
    )
    assert fit_language_model(documents(spark, [(1, "text", "en")])).predict(
        "other"
    ) == ("en", 1.0)


def test_held_out_accuracy_on_the_corpus(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table(data_dir, "documents").to_pylist()
    }
    predictions = records(queries.document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)
