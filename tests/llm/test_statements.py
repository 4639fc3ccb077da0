from tapwatch.llm import queries, statements
from tests.compare import assert_same_rows, read_table, run_sql


def test_text_duplicates_match_all_pairs_sql(spark, small_data_dir):
    expected = run_sql(
        statements.TEXT_DUPLICATES_SQL,
        documents=read_table(small_data_dir, "documents"),
    )
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.text_duplicates(spark, small_data_dir), expected)


def test_embedding_duplicates_match_all_pairs_sql(spark, small_data_dir):
    expected = run_sql(
        statements.EMBEDDING_DUPLICATES_SQL,
        embeddings=read_table(small_data_dir, "embeddings"),
    )
    assert_same_rows(queries.embedding_duplicates(spark, small_data_dir), expected)
