import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapwatch.llm import bpe, queries
from tapwatch.llm.transducer import Lexicon, compile_lexicon
from tapwatch.operators.relational import create_local_df
from tests.compare import read_table, records, values
from tests.llm.brute_force import sha256
from tests.llm.builders import documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def open_lexicon(directory, entries):
    (directory / "lexicon").write_bytes(compile_lexicon(entries.items()))
    return Lexicon(str(directory / "lexicon"))


WORDS = st.text("abé", max_size=5).map(str.encode)


@settings(database=None, deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 3), min_size=1, max_size=4)),
    st.lists(WORDS),
)
def test_transducer_returns_ids_only_for_known_words(
    tmp_path_factory, entries, extra_words
):
    words = [*extra_words, *entries]
    ids, counts = open_lexicon(tmp_path_factory.mktemp("fst"), entries).look_up(words)
    assert [part.tolist() for part in np.split(ids, counts.cumsum())[:-1]] == [
        entries.get(word, []) for word in words
    ]


def test_common_suffixes_share_states(tmp_path):
    entries = {
        bytes([65 + stem]) + suffix: [stem, suffix_id]
        for stem in range(20)
        for suffix, suffix_id in ((b"ing", 90), (b"ed", 91))
    }
    assert open_lexicon(tmp_path, entries).n_arcs == 20 + len("ing") + len("ed") + 2


@pytest.mark.parametrize("lexicon_words", [0, 1_000])
def test_ids_and_decoded_text_match_reference_tokenizer(
    spark, path, library, lexicon_words
):
    texts = [
        *[
            None,
            "",
            " \n\t",
            "It's THEY'LL've  123,4!?'s",
            "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>",
        ],
        *[
            "ΟΔΟΣ İstanbul ǅ ẞ é ́x",
            "a\x1cb\x85c\xa0d e​f\0",
            "漢字 😀 ½ Ⅷ ٣",
            "aaaaaaa" * 3_000,
        ],
        "".join(map(chr, range(0x250))) + "".join(map(chr, range(0x2010, 0x2028))),
        " ".join(
            f"a{chr(code)}b" for code in (*range(0x3000), *range(0x10000, 0x20000, 7))
        ),
        "the cat and the hat " * 20_000,
    ]
    rows = [*enumerate(texts), *enumerate(texts[:8])]
    actual = records(
        bpe.encode(documents(spark, rows), path, lexicon_words, round_trip=True)
    )
    assert len(actual) == len(rows)
    for row in actual:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"], row["size"]) == (
            ids,
            library.decode(ids, skip_special_tokens=False),
            "extra",
        )


def test_long_repeated_words_are_encoded_but_excluded_from_lexicon(
    spark, path, library, monkeypatch
):
    compiled = {}

    def spy_compile_lexicon(entries):
        compiled.update(entries)
        return compile_lexicon(compiled.items())

    monkeypatch.setattr(bpe, "compile_lexicon", spy_compile_lexicon)
    text = f"short {'x' * 32} {'x' * 33} {'漢字' * 2_000}"
    result_df = bpe.encode(documents(spark, [(1, text), (2, text)]), path)
    assert (
        values(result_df, "ids")
        == [library.encode(text, add_special_tokens=False).ids] * 2
    )
    assert set(compiled) == {b"short", b"x" * 32}


def test_decode_skips_invalid_token_ids(spark, path):
    input_df = create_local_df(
        spark, [[None], [[]], [[518, None, -1, 10**6, 49_407]]], {"ids": "array<int>"}
    )
    assert values(bpe.decode(input_df, path), "decoded") == [
        "",
        "",
        "the</w> <|endoftext|>",
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, path):
    assert bpe.encode(documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="supported"):
        bpe.WordBpe(Path(path).with_name("byte_bpe_50k.json").read_text())


def test_corpus_token_digests_match_reference_tokenizer(spark, small_data_dir, library):
    expected = []
    for row in read_table(small_data_dir, "documents").to_pylist():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids, False)),
            )
        )
    result_df = queries.token_digests(spark, small_data_dir)
    assert values(result_df, *result_df.columns) == sorted(expected)
