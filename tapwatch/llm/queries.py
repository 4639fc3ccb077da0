"""Queries that run each corpus operator with production settings on its full input table in a data folder."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, sha2

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.llm import bpe
from tapwatch.llm.embedding_dedup import find_near_duplicate_vectors
from tapwatch.llm.language import LanguageModel, fit_language_model, identify_languages
from tapwatch.llm.license_templates import FAMILY_NAMES, NAMES
from tapwatch.llm.licenses import scan_licenses
from tapwatch.llm.line_templates import drop_recurring_lines
from tapwatch.llm.minhash import group_near_duplicates
from tapwatch.llm.mixing import Mix, mix_sources
from tapwatch.llm.pii import find_personal_data
from tapwatch.llm.posting_index import PostingIndex
from tapwatch.llm.style_tree import extract_main_text
from tapwatch.operators.relational import null_safe_join, create_local_df

CORE_KINDS = ("email", "ip", "card", "phone")
_IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
_NAME_ONLY_SCORE = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links (same label, cosine similarity >= 0.93) and its group."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93, within="label"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans and scores, with counts and a digest for the four core kinds."""

    def format_spans(column_name: str) -> Column:
        return expr(
            f"array_join(transform({column_name}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    with_spans = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return with_columns(
        with_spans, core=f"filter(spans, s -> s.kind IN {CORE_KINDS})"
    ).select(
        "doc_id",
        *aliased_columns(
            **{
                f"n_{kind}": f"bigint(size(filter(core, s -> s.kind = '{kind}')))"
                for kind in CORE_KINDS
            }
        ),
        *aliased_columns(
            base_sha256=sha2(format_spans("core"), 256), spans=format_spans("spans")
        ),
        *aliased_columns(scores="array_join(CAST(spans.score AS array<string>), ',')"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with recurring lines removed, plus the line numbers and templates of the dropped lines."""
    cleaned = drop_recurring_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(dropped)) AS n_dropped",
        "array_join(CAST(dropped.line_no AS array<string>), ',') AS dropped_lines",
        r"array_join(dropped.template, '\n') AS templates",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return PostingIndex.build(embeddings).search(embeddings.filter("vec_id % 20 = 0"))


def tokenizer_path() -> str:
    """Return the URI of the production tokenizer, in the folder set by the TOKENIZER_DIR environment variable."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/word_bpe_49k.json"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"), tokenizer_path(), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences and the positions where any of the four common families is mentioned.

    The score is the highest coverage of a licence notice, 0.5 for name-only matches, and 0 if none are found.
    """
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    scores_expr = f"transform(licenses, found -> IF(found.template < {len(NAMES)}, {_NAME_ONLY_SCORE}D, found.coverage))"
    return with_columns(
        scanned, base=f"filter(licenses, found -> found.template < {len(FAMILY_NAMES)})"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        f"coalesce(array_max({scores_expr}), 0D) AS score",
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents, holding out a third by id checksum."""
    return fit_language_model(docs.filter(f"NOT {_IS_HELD_OUT}"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def build_production_mix(docs: DataFrame) -> Mix:
    """Build a mix with a 1.5x word budget, at most two epochs, and weights cycling 3, 1, 2 over the sorted sources."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle([3, 1, 2]))),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size and word count sampled into the mix, with its source's size and target."""
    mix = build_production_mix(
        read_table(spark, folder, "documents").selectExpr(
            "doc_id", "text", "string(source) AS source"
        )
    )
    rows = [
        (source, size, mix.targets[source]) for source, size in mix.source_sizes.items()
    ]
    sources = create_local_df(
        spark, rows, {"source": "string", "source_size": "long", "target": "double"}
    )
    return null_safe_join(mix.documents, broadcast(sources), ["source"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(taken_for) AS taken",
        "source",
    )
