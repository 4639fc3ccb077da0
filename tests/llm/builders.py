"""Builders for small corpus DataFrames. All texts, addresses and numbers in these tests are synthetic."""

from pyspark.sql.functions import lit

from tapwatch.operators.relational import create_local_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id size bucket score spans dropped ids decoded licenses n_words lang_pred taken_for kept component_id "
    "n_links vector scope draw pattern page site node doc count place rank"
).split()


def with_conflicting_columns(df):
    """Add extra columns whose names could collide with an operator's own columns."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("extra"))
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA)
    )


def embeddings(spark, rows):
    """Create an embeddings DataFrame from (vec_id, embedding, label) tuples."""
    embedding_rows = [
        (vec_id, None if vector is None else list(vector), label)
        for vec_id, vector, label in rows
    ]
    return with_conflicting_columns(
        create_local_df(
            spark,
            embedding_rows,
            {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
        )
    )


def pages(spark, rows):
    """Create a pages DataFrame from (page_id, url, html) tuples."""
    df = create_local_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    return with_conflicting_columns(df).withColumn("text", lit(7))
