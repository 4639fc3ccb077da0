"""Tests for table storage, checkpoint directories and generic join helpers."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import expr

from tapwatch import session
from tapwatch.operators.relational import collect_bounded, look_up, create_local_df
from tapwatch.sources.tables import Table
from tests.compare import values


def rows(spark, *records):
    return create_local_df(
        spark, records, {"key": "string", "day": "int", "note": "string"}
    )


def keys(spark, *key_values):
    return create_local_df(spark, zip(key_values), {"key": "string"})


def open_table(spark, output_dir):
    return Table(spark, output_dir, "notes", {"week": expr("day DIV 7")})


def content(table):
    return set(values(table.read(), "key", "day", "note"))


def files(output_dir, week):
    return set(Path(output_dir, "notes", f"week={week}").glob("part-*"))


def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(spark, out):
    open_table(spark, out).append(
        rows(spark, ("a", 1, "old"), (None, 2, "old"), ("c", 8, "old"))
    )
    unaffected_files = files(out, 1)
    for _ in range(2):
        open_table(spark, out).upsert(
            rows(spark, (None, 2, "new"), ("d", 20, "new")), ["key", "day"]
        )
    table = open_table(spark, out)
    assert content(table) == {
        ("a", 1, "old"),
        (None, 2, "new"),
        ("c", 8, "old"),
        ("d", 20, "new"),
    }
    assert table.read().count() == 4 and files(out, 1) == unaffected_files
    assert values(table.read([1, 5]), "key") == ["c"] and table.read([5]).isEmpty()


def test_replace_moves_rows_across_partitions_and_deletes_stale_rows(spark, out):
    table = open_table(spark, out)
    table.append(
        rows(
            spark,
            ("a", 1, "old"),
            ("b", 2, "old"),
            ("b", 8, "old"),
            ("c", 15, "old"),
            ("gone", 22, "old"),
        )
    )
    original_files = files(out, 2)
    table.replace(rows(spark, ("b", 16, "new")), keys(spark, "b", "b", "gone"))
    assert files(out, 2) > original_files
    table.replace(rows(spark, ("b", 16, "new")), keys(spark, "b", "gone"))
    assert (
        content(table) == {("a", 1, "old"), ("b", 16, "new"), ("c", 15, "old")}
        and table.read().count() == 3
    )


def test_recovers_from_crash_during_partition_swap(spark, out, monkeypatch):
    def delete_files_and_fail(*_):
        for path in files(out, 0):
            path.unlink()
        raise SystemError

    open_table(spark, out).append(rows(spark, ("a", 1, "old"), ("b", 2, "old")))
    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Table, "_store", delete_files_and_fail)
        open_table(spark, out).replace(rows(spark, ("b", 3, "new")), keys(spark, "b"))
    assert content(open_table(spark, out)) == {("a", 1, "old"), ("b", 3, "new")}


def test_append_does_not_commit_orphan_files_from_killed_job(spark, out):
    table = open_table(spark, out)
    table.append(rows(spark, ("a", 1, "old")))
    # Simulate the output of a job killed after task commit but before job commit.
    orphan = Path(
        out,
        "notes",
        "_temporary",
        "0",
        "task_202401010000_0001_m_000000",
        "week=0",
        "part-orphan.parquet",
    )
    orphan.parent.mkdir(parents=True)
    orphan.write_bytes(min(files(out, 0)).read_bytes())
    table.append(rows(spark, ("b", 2, "new")))
    assert values(table.read(), "key") == ["a", "b"]


def test_empty_table_is_readable(spark, out):
    with pytest.raises(FileNotFoundError):
        open_table(spark, out).read()
    open_table(spark, out).append(rows(spark))
    assert (
        open_table(spark, out).read().columns == ["key", "day", "note"]
        and content(open_table(spark, out)) == set()
    )


def test_write_does_not_overwrite_unrelated_files(spark, out):
    unrelated_file = Path(out, "notes", "thesis.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, out, "notes").write(rows(spark, ("a", 1, "new")))
    assert unrelated_file.read_text() == "keep me"


def test_append_rejects_mismatched_partitioning(spark, out):
    open_table(spark, out).append(rows(spark, ("a", 1, "old")))
    with pytest.raises(ValueError, match="other columns or partitions"):
        Table(spark, out, "notes", {"month": expr("day DIV 30")}).append(
            rows(spark, ("a", 1, "new"))
        )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_salted_join_matches_broadcast_join(spark):
    events_df = spark.range(500).selectExpr(
        "IF(id % 5 = 0, string(id), 'hot') AS key", "id"
    )
    lookup_df = rows(spark, ("hot", 1, "x"), ("5", 2, "y"))
    broadcast, salted = (
        values(look_up(events_df, lookup_df, "key", "id", limit), "id", "note")
        for limit in (1 << 20, 0)
    )
    assert broadcast == salted and len(salted) == 500


@pytest.mark.parametrize("shared", [None, "hdfs://cluster.test/scratch"])
def test_checkpoint_on_cluster_requires_shared_dir(shared):
    mock_df = MagicMock()
    spark_context = mock_df.sparkSession.sparkContext
    spark_context.master, spark_context.getCheckpointDir.return_value = "yarn", None
    mock_df.sparkSession.conf.get.return_value = shared
    if shared:
        session.checkpoint(mock_df)
        spark_context.setCheckpointDir.assert_called_once_with(shared)
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.checkpoint(mock_df)
