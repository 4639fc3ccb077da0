"""Byte-pair encoding and decoding, with the corpus's frequent words compiled into a transducer.

Spark counts words across the whole corpus. The most frequent are encoded once and compiled into a
lexicon, which every executor memory-maps. Other words are merged by rank on the fly, so the token
ids never depend on the lexicon's contents.
"""

import heapq
import json
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from tapwatch.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    slice_by_bytes,
    with_struct_fields,
)
from tapwatch.llm.transducer import Lexicon, compile_lexicon
from tapwatch.session import broadcast, scratch_folder
from tapwatch.sources import filesystem

# Normalisation and pre-tokenisation steps that a supported tokenizer file must declare.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Outside Latin letters and common punctuation, character classes and casing depend on each library's Unicode version.
_NON_LATIN_PATTERN = r"[^\x00-\x{024F}\x{2010}-\x{2027}]"
_ENCODING_BYTES = 4 << 20
_COUNTING_BYTES = 16 << 20
_LEXICON_WORD_BYTES = 32


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol. Printable bytes map to themselves, the rest to U+0100 onwards."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(code_points))
        for byte in range(0x100)
    ]


def _compile_latin_word_pattern() -> re.Pattern:
    """Compile a regex that matches a newline or a word, with Unicode classes expanded for Latin text."""
    latin_chars = "".join(map(chr, range(0x250))).lower()
    letters, numbers = (
        "".join(filter(predicate, latin_chars))
        for predicate in (str.isalpha, str.isnumeric)
    )
    word_pattern = (
        _WORD_PATTERN.replace(r"\p{L}", letters)
        .replace(r"\p{N}", numbers)
        .replace(r"\s", r"\n\x85\xa0")
    )
    return re.compile(rf"\n|{word_pattern}")


class WordBpe:
    """Lower-casing, byte-level BPE tokenizer with end-of-word suffixes, built from a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            (spec["normalizer"] or {}).get("normalizers") != _NORMALISERS
            or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or spec["decoder"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(
                "only lower-casing, byte-level BPE with marked word ends is supported"
            )
        vocabulary = model["vocab"]
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._special_ids)[::-1])) or ' '})"
        )
        self._byte_ids = [vocabulary[symbol] for symbol in _byte_symbols()]
        self._last_byte_ids = [
            vocabulary[symbol + model["end_of_word_suffix"]]
            for symbol in _byte_symbols()
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._word_or_break = _compile_latin_word_pattern()
        self._unicode_rules = tokenizers.Tokenizer.from_str(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )

    def words(self, stretches: pa.Array) -> pa.ListArray:
        """Normalise and pre-tokenise text segments into words for BPE. Segments must not contain ASCII whitespace.

        Latin segments are split together in one regex pass. Each special token becomes a separate word.
        """
        needs_fallback = pc.match_substring_regex(
            stretches, f"{_NON_LATIN_PATTERN}|{self._special.pattern}"
        )
        latin_segments = stretches.filter(pc.invert(needs_fallback)).to_numpy(
            zero_copy_only=False
        )
        pre_tokens = self._word_or_break.findall(
            "\n".join([*latin_segments, ""]).lower()
        )
        for segment in stretches.filter(needs_fallback).to_pylist():
            pre_tokens += [*self._odd_words(segment), "\n"]
        pre_tokens = pa.array(pre_tokens, pa.string())
        is_separator = pc.equal(pre_tokens, "\n").to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(stretches)))
        inverse_order = (
            needs_fallback.to_numpy(zero_copy_only=False)
            .argsort(kind="stable")
            .argsort(kind="stable")
        )
        return pa.ListArray.from_arrays(offsets, pre_tokens.filter(~is_separator)).take(
            inverse_order
        )

    def _odd_words(self, stretch: str) -> Iterator[str]:
        for index, part in enumerate(self._special.split(stretch)):
            if index % 2:
                yield part
            else:
                normalised = self._unicode_rules.normalizer.normalize_str(part)
                yield from (
                    word
                    for word, _ in self._unicode_rules.pre_tokenizer[
                        0
                    ].pre_tokenize_str(normalised)
                )

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by merging its lowest-rank adjacent pair, leftmost first, until no merge applies."""
        if (special_id := self._special_ids.get(word.decode())) is not None:
            return [special_id]
        ids = [
            *map(self._byte_ids.__getitem__, word[:-1]),
            self._last_byte_ids[word[-1]],
            None,
        ]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        merges = self._merges
        heap = [
            (*merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            rank, merged_id, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((ids[pos], ids[right_pos])) == (rank, merged_id):
                ids[pos], ids[right_pos] = merged_id, None
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                if rule := merges.get((ids[prev_pos[pos]], merged_id)):
                    heapq.heappush(heap, (*rule, prev_pos[pos]))
                if rule := merges.get((merged_id, ids[next_pos[pos]])):
                    heapq.heappush(heap, (*rule, pos))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to space-separated tokens. Null lists count as empty; null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        valid_prefix_counts = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_prefix_counts[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    lexicon_words: int = 200_000,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column. With ``round_trip``, also add ``decoded``, as ``decode`` would.

    The ids match those of the tokenizers library without added special tokens, truncation or padding.
    The lexicon holds at most ``lexicon_words`` words of up to 32 bytes; its size only affects performance.

    Null or blank text yields no ids, and texts and words of any length are encoded in full. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output. Other columns pass through
    unchanged, including nulls; existing columns with the same names as the output columns are replaced.
    """
    rules = _load(docs.sparkSession, tokenizer_path)
    text = col("text").cast("string")
    lexicon_name = _distribute_lexicon(
        docs.select(text.alias("text")), rules, lexicon_words
    )

    @arrow_udf("ids array<int>, decoded string" if round_trip else "ids array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(SparkFiles.get(lexicon_name))
        for texts in batches:
            for chunk in slice_by_bytes(texts, _ENCODING_BYTES):
                fields = {"ids": _encode(rules.value, lexicon, texts[chunk])}
                if round_trip:
                    fields["decoded"] = rules.value.decode(fields["ids"])
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(docs, encode_batches(text))


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column of space-separated tokens, including special tokens.

    A null or empty list yields an empty string, null or unknown ids are skipped, and lists of any length are
    decoded in full. Duplicate rows are preserved and empty input produces empty output. Other columns pass
    through unchanged, including nulls; an existing ``decoded`` column is replaced.
    """
    rules = _load(rows.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return rules.value.decode(ids)

    return rows.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


def _load(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast the tokenizer. Its size depends only on the tokenizer file, not on the corpus."""
    return broadcast(spark, WordBpe(filesystem.read_text(spark, path)))


def _distribute_lexicon(texts_df: DataFrame, rules: Broadcast, size: int) -> str:
    """Compile the most frequent short words into a lexicon, ship it to executors and return its ``SparkFiles`` name.

    A word can be as long as a whole text, so both word count and length are capped to bound driver memory.
    """
    spark = texts_df.sparkSession
    counts_df = texts_df
    for count_func in (_count_whitespace_tokens, partial(_count_words, rules)):
        counts_df = (
            map_batches(counts_df, count_func, "text string, n long")
            .groupBy("text")
            .agg(F.sum("n").alias("n"))
        )
    candidates_df = counts_df.filter(
        f"n > 1 AND octet_length(text) <= {_LEXICON_WORD_BYTES}"
    )
    top_words = candidates_df.orderBy(desc("n"), "text").limit(size).toArrow()
    words = top_words["text"].cast(pa.binary()).to_pylist()
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    path = f"{scratch_folder(spark, 'lexicon')}/{file_name}"
    filesystem.write_bytes(
        spark, path, compile_lexicon((word, rules.value.merge(word)) for word in words)
    )
    spark.sparkContext.addFile(path)
    return file_name


def _count_whitespace_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Count whitespace-delimited segments.

    Words never span whitespace, so counting segments first means each distinct one is pre-tokenised only once.
    """
    for chunk in slice_by_bytes(batch["text"], _COUNTING_BYTES):
        segments, counts = (
            pc.ascii_split_whitespace(batch["text"][chunk])
            .flatten()
            .value_counts()
            .flatten()
        )
        yield {"text": segments, "n": counts}


def _count_words(rules: Broadcast, stretches: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in slice_by_bytes(stretches["text"]):
        words = rules.value.words(stretches["text"][chunk])
        yield {
            "text": words.flatten(),
            "n": stretches["n"][chunk].take(words.value_parent_indices()),
        }


def _encode(rules: WordBpe, lexicon: Lexicon, texts: pa.Array) -> pa.ListArray:
    """Encode each distinct word once, then concatenate the ids per segment and per text."""
    segments = pc.ascii_split_whitespace(texts.fill_null(""))
    segment_dict = segments.flatten().dictionary_encode()
    words = rules.words(segment_dict.dictionary)
    word_dict = words.flatten().dictionary_encode()

    distinct_words = word_dict.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    ids, counts = lexicon.look_up(distinct_words)
    row_indices = np.arange(len(distinct_words))
    miss_indices = np.flatnonzero(counts == 0)
    row_indices[miss_indices] = len(distinct_words) + np.arange(len(miss_indices))
    merged_ids = pa.array(
        [rules.merge(word) for word in distinct_words[miss_indices]],
        pa.list_(pa.int32()),
    )
    ids_by_word = pa.concat_arrays(
        [pa.ListArray.from_arrays(lengths_to_offsets(counts), ids), merged_ids]
    ).take(row_indices)
    return _concat_lists(
        _concat_lists(ids_by_word.take(word_dict.indices), words).take(
            segment_dict.indices
        ),
        segments,
    )


def _concat_lists(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate consecutive lists in ``parts`` into one list per group, using the offsets of ``groups``."""
    return pa.ListArray.from_arrays(parts.offsets.take(groups.offsets), parts.values)
