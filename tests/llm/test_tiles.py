from collections import Counter
from itertools import combinations

from tapwatch.llm.batches import map_groups
from tapwatch.llm.components import connected_components
from tapwatch.llm.tiles import TILE_KEYS, TILE_ORDER, iter_tile_pairs, tile_buckets
from tests.compare import values


def test_tiles_have_bounded_size_and_emit_each_unresolved_pair_once(spark):
    members_df = spark.range(300).selectExpr(
        "id", "IF(id < 250, 0, id DIV 7) bucket", "1 weight", "id % 10 > 0 settled"
    )

    def generate_pairs(batch, bounds):
        ids = batch["id"].to_numpy()
        return (
            {"one": ids[left], "other": ids[right]}
            for left, right in iter_tile_pairs(batch, bounds)
        )

    tiles_df = tile_buckets(members_df, capacity=15)
    pairs_df = map_groups(
        tiles_df, TILE_KEYS, generate_pairs, "one long, other long", TILE_ORDER
    )
    assert values(pairs_df, "least(one, other)", "greatest(one, other)") == [
        (a.id, b.id)
        for a, b in combinations(members_df.collect(), 2)
        if a.bucket == b.bucket and not (a.settled and b.settled)
    ]
    tile_rows = tiles_df.collect()
    assert (
        max(Counter((row.bucket, row.low, row.high) for row in tile_rows).values()) < 50
    )
    assert max(Counter(row.id for row in tile_rows if row.settled).values()) == 2


def test_chain_and_hub_form_two_components(spark):
    chain_df = spark.range(60).selectExpr(
        "id * 37 % 61 AS id", "(id + 1) * 37 % 61 AS peer"
    )
    hub_df = spark.range(100, 5_000).selectExpr("id", "2000L AS peer")
    sizes_df = connected_components(chain_df.union(hub_df)).groupBy("component").count()
    assert values(sizes_df, "component", "count") == [(0, 60), (100, 4_899)]
