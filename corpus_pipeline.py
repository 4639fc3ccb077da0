"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the ``documents`` schema; any extra columns are dropped, regardless of name.
Nulls are allowed in any column, texts may have any length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import with_columns
from tapwatch.llm import bpe
from tapwatch.llm.language import filter_by_language_score
from tapwatch.llm.line_templates import drop_recurring_lines
from tapwatch.llm.minhash import MinHash, drop_near_duplicates
from tapwatch.llm.queries import (
    train_language_model,
    build_production_mix,
    read_table,
    tokenizer_path,
)
from tapwatch.llm.words import WORD_PATTERN
from tapwatch.session import stage_result

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match one of the labelled languages.

    Unlabelled documents can pass the filter, and duplicate rows are kept or dropped together. If no document
    has a label, there is no training data, so every document containing a letter is kept.
    """
    docs = docs.select(COLUMNS)
    model = train_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.families
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but one text, then drop documents left with no words as a result.

    Exact duplicates, including duplicate rows, stay identical and near-duplicate pairs stay similar, so the
    next stage can deduplicate them. Null and blank texts pass through unchanged.
    """
    cleaned_df = drop_recurring_lines(
        docs.select(COLUMNS), keep_one=True, near_copies=MinHash()
    )
    filtered_df = cleaned_df.filter(
        f"size(dropped) = 0 OR text RLIKE r'{WORD_PATTERN}'"
    )
    return with_columns(
        filtered_df, n_chars="IF(size(dropped) = 0, n_chars, length(text))"
    ).select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Documents with no id or no words are all kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each document zero, one or two times.

    Documents with no words are dropped. A null source is treated as a separate source, and duplicate
    rows get the same sampling decision.
    """
    mixed_df = build_production_mix(docs.select(COLUMNS)).documents
    return with_columns(mixed_df, taken_for="explode(taken_for)").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, preserving duplicate rows. Null or blank text yields no tokens."""
    encoded_df = bpe.encode(docs.select(COLUMNS), tokenizer_path())
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in a data folder.

    Each stage's output is materialised as Parquet and read back. It is deleted as soon as the next one is
    written, so shared storage never holds the output of more than two stages.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, transform) = stages
        return stage_result(
            spark, lambda: transform(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
