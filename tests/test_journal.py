from pathlib import Path

from tapwatch.operators.relational import create_local_df
from tapwatch.sources.journal import Journal, layout_by_capture
from tests.compare import counted_rows, values

KEY = ["capture_id", "place"]


def rows(spark, *data):
    return create_local_df(
        spark, data, {"capture_id": "bigint", "place": "bigint", "note": "string"}
    )


def test_upserts_and_deletes_apply_across_compaction(spark, out):
    journal, expected = (
        Journal(spark, out, "notes", KEY, layout_by_capture("place")),
        {},
    )
    for batch in (1, 2, 3, 15, 16, 17):
        upsert_key, delete_key = (batch % 3 * 1_000, batch % 2), (1_000, batch % 2)
        journal.add(
            batch,
            rows(spark, (*upsert_key, str(batch))),
            None if upsert_key == delete_key else rows(spark, (*delete_key, None)),
        )
        expected = {
            key: note for key, note in expected.items() if key != delete_key
        } | {upsert_key: str(batch)}
    snapshot_df = Journal(spark, out, "notes").read()
    assert values(snapshot_df, *snapshot_df.columns) == sorted(
        (*key, note) for key, note in expected.items()
    )
    assert {
        path.split("/notes/")[1].split("/")[0] for path in snapshot_df.inputFiles()
    } == {"batch-000000016", "batch-000000017"}
    assert values(
        journal.before(18, journal.layout.around(rows(spark, (0, 1, None)))), "note"
    ) == ["15"]


def test_uncommitted_batch_is_ignored_and_replay_reads_only_earlier_batches(spark, out):
    journal = Journal(spark, out, "notes", KEY, layout_by_capture())
    journal.add(1, rows(spark, (1, 1, "first")))
    journal.add(2, rows(spark, (1, 1, "torn"), (1, 2, "torn")))
    assert values(journal.before(2), "note") == ["first"]
    Path(out, "notes", "batch-000000002", "_SUCCESS").unlink()
    assert values(journal.read(), "note") == ["first"]
    journal.add(2, rows(spark, (1, 3, "replayed")))
    assert values(journal.read(), "note") == ["first", "replayed"]


def test_add_and_read_excludes_rows_from_compacted_batches(spark, out):
    journal = Journal(spark, out, "notes", layout=layout_by_capture("place"))
    for batch in (15, 16, 17):
        added_df = journal.add_and_read(batch, rows(spark, (1, batch, None)))
        with counted_rows(spark) as counts:
            assert values(added_df, *added_df.columns) == [(1, batch, None)]
        assert counts["read"] == 1
    assert values(journal.read(), "place") == [15, 16, 17]


def test_rows_read_by_lookup_do_not_grow_with_history_size(spark, tmp_path):
    def count_rows_read(num_rows):
        journal = Journal(
            spark, f"{tmp_path}/{num_rows}", "notes", KEY, layout_by_capture("place")
        )
        journal.add(
            16,
            spark.range(num_rows).selectExpr(
                "id % 7 AS capture_id", "id AS place", "'old' AS note"
            ),
        )
        with counted_rows(spark) as counts:
            assert (
                journal.before(
                    17, journal.layout.around(rows(spark, (0, 7_000, None)))
                ).count()
                == 1
            )
        return counts["read"]

    assert count_rows_read(200_000) <= 1.1 * count_rows_read(20_000) < 2_500


def test_multi_capture_lookup_codegen_stays_under_jit_method_size_limit(spark, out):
    journal = Journal(spark, out, "notes", layout=layout_by_capture("place"))
    journal.add(
        1,
        spark.range(640).selectExpr(
            "id % 64 AS capture_id", "id AS place", "'old' AS note"
        ),
    )
    lookup_df = journal.before(
        2, journal.layout.around(rows(spark, *((i, i, None) for i in range(32))))
    )
    stages = lookup_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8_000
    )
    assert values(lookup_df, "place") == list(range(32))
