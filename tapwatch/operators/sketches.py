"""Bounded-size sketches and summaries for cardinality, quantile and heavy-hitter queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import utc_date
from tapwatch.functions.traffic import HAS_ADDRESSES
from tapwatch.operators.ordered import with_running_aggregates
from tapwatch.operators.relational import null_safe_join, create_local_df
from tapwatch.operators.traffic import with_sensor, with_window
from tapwatch.schemas import HOST_PAIR, WINDOW_KEY
from tapwatch.session import checkpoint
from tapwatch.settings import DEFAULTS, Settings

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error below 1%.
_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _null_safe_hash_sql(*columns: str) -> str:
    """Build SQL that hashes the columns together with their null flags, since Spark's hash functions skip nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def _hll_sketch_sql(*columns: str) -> str:
    return f"hll_sketch_agg({_null_safe_hash_sql(*columns)}, {_PRECISION})"


def window_cardinalities(
    packets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of host pairs, addresses and ports per window. Null counts as a value."""
    columns_by_metric = {
        "pairs": HOST_PAIR,
        "src_addrs": ["src_addr"],
        "dst_addrs": ["dst_addr"],
        "src_ports": ["src_port"],
        "dst_ports": ["dst_port"],
    }
    estimates = {
        name: f"hll_sketch_estimate({_hll_sketch_sql(*columns)})"
        for name, columns in columns_by_metric.items()
    }
    return (
        with_window(packets, settings)
        .groupBy(*WINDOW_KEY)
        .agg(*aliased_columns(packet_count="count(*)", **estimates))
    )


def daily_sketches(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of hosts and host pairs per sensor and day."""
    per_capture = (
        packets.filter(HAS_ADDRESSES)
        .groupBy("capture_id", *aliased_columns(packet_date=utc_date("ts")))
        .agg(
            *aliased_columns(
                packet_count="count(*)",
                hosts=f"hll_union({_hll_sketch_sql('src_addr')}, {_hll_sketch_sql('dst_addr')})",
                pairs=_hll_sketch_sql(*HOST_PAIR),
            )
        )
    )
    aggregates = aliased_columns(
        packet_count="sum(packet_count)",
        hosts="hll_union_agg(hosts)",
        pairs="hll_union_agg(pairs)",
    )
    return (
        with_sensor(per_capture, captures)
        .groupBy("sensor", "packet_date")
        .agg(*aggregates)
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_sketches`` into estimates per sensor and day (``depth`` 2), per sensor (1) and overall (0)."""
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("hosts", "pairs")
    }
    return (
        sketches.rollup("sensor", "packet_date")
        .agg(
            *aliased_columns(
                depth="2 - bit_count(grouping_id())",
                packet_count="sum(packet_count)",
                **estimates,
            )
        )
        .select("depth", "sensor", "packet_date", "packet_count", *estimates)
    )


def length_quantiles(
    packets: DataFrame, captures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute frame length quantiles and summary statistics per sensor and protocol.

    Frame length has low cardinality, so an exact histogram is as compact as a quantile sketch.
    """
    group_keys = ("sensor", "protocol")
    per_capture = packets.groupBy("capture_id", "protocol", "length").agg(
        *aliased_columns(times="count(*)")
    )
    histogram = checkpoint(
        with_sensor(per_capture, captures)
        .groupBy(*group_keys, "length")
        .agg(*aliased_columns(times="sum(times)"))
    )
    cumulative = with_running_aggregates(
        histogram,
        group_keys,
        "shiftright(length, 12)",
        ["length"],
        up_to=("sum", "times"),
    )
    return (
        null_safe_join(
            cumulative,
            histogram.groupBy(*group_keys).agg(*aliased_columns(size="sum(times)")),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                packet_count="sum(times)",
                min_length="min(length)",
                max_length="max(length)",
                small_count=f"sum(IF(length < {settings.small_packet_limit}, times, 0))",
                **{
                    name: f"min(IF(up_to >= {quantile} * size, length, NULL))"
                    for name, quantile in _QUANTILES.items()
                },
            )
        )
    )


def heavy_hitters(packets: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return directed host pairs that account for at least a ``min_support`` fraction of packets with addresses.

    The first pass keeps about ``2 / min_support`` counters per task and yields a superset of those pairs.
    The second pass computes exact counts for these candidates only.
    """
    pairs = with_columns(
        packets.filter(HAS_ADDRESSES).select(*HOST_PAIR),
        fingerprint=_null_safe_hash_sql(*HOST_PAIR),
    )
    frequent_items = pairs.stat.freqItems(["fingerprint"], min_support / 2).first()[0]
    candidates = create_local_df(
        packets.sparkSession,
        ((value, True) for value in frequent_items),
        {
            "fingerprint": "bigint",
            "is_candidate": "boolean",
        },
    )
    # Group non-candidate pairs under null addresses so they still count towards the total.
    counts = checkpoint(
        pairs.join(broadcast(candidates), "fingerprint", "left")
        .groupBy(
            *aliased_columns(
                **{name: f"IF(is_candidate, {name}, NULL)" for name in HOST_PAIR}
            )
        )
        .agg(*aliased_columns(packet_estimate="count(*)"))
    )
    counts_with_total = counts.withColumn(
        "total_packets", counts.select(F.sum("packet_estimate")).scalar()
    )
    return counts_with_total.filter(
        f"{HAS_ADDRESSES} AND packet_estimate >= {min_support} * total_packets"
    )
