"""Order-dependent operators that avoid processing a whole group in a single task.

A window function partitioned by capture, host pair or label would sort each group on one core. These
operators split each group into ordered chunks, process the chunks in parallel, and combine the results
using one or two summary rows per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import MICROS_PER_SECOND
from tapwatch.session import checkpoint

_RANGE_BLOCK_SIZE = 4_096


def expand_range(
    rows: DataFrame,
    output_col: str,
    first: str,
    last: str,
    step: int | str = 1,
    *,
    share_out: bool = False,
) -> DataFrame:
    """Explode each row over the integers from ``first`` to ``last`` inclusive, dropping rows with an empty range.

    The range is generated in blocks to avoid building one huge array. Set ``share_out`` when a few
    rows expand to very many: it repartitions the blocks across all cores, whereas Spark would size
    the stage by its small input and run a single task.
    """
    ranges = with_columns(
        rows,
        _first=f"bigint({first})",
        _last=f"bigint({last})",
        _step=f"bigint({step})",
    )
    blocks = with_columns(
        ranges.filter("_first <= _last"),
        _block=f"explode(sequence(_first, _last, _step * {_RANGE_BLOCK_SIZE}))",
    )
    if share_out:
        blocks = blocks.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *blocks.columns
        )
    explode_sql = f"explode(sequence(_block, least(_block + _step * {_RANGE_BLOCK_SIZE - 1}, _last), _step))"
    return with_columns(blocks, **{output_col: explode_sql}).drop(
        "_first", "_last", "_step", "_block"
    )


def assign_balanced_chunks(
    rows: DataFrame, order: Sequence[str], chunk_count: int | None = None
) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition id as ``chunk``.

    If ``chunk_count`` is omitted, Spark chooses the number of chunks from the size of the data.
    """
    partitioned_df = (
        rows.repartitionByRange(chunk_count, *order)
        if chunk_count
        else rows.repartitionByRange(*order)
    )
    return checkpoint(partitioned_df.withColumn("chunk", spark_partition_id()))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: str | Column,
    order: Sequence[str | Column],
    *,
    inclusive: bool = True,
    **agg_specs: tuple[str, str],
) -> DataFrame:
    """Add running aggregates within each group, including the current row if ``inclusive`` is set.

    Each keyword maps a new column name to ``(function, expression)``, where the function is
    ``sum``, ``min`` or ``max``. ``chunk`` must be non-decreasing in ``order``. The input is read
    twice, so callers should checkpoint it if it is expensive to compute.
    """
    chunked_df = with_columns(
        rows,
        _chunk=chunk,
        _seed="false",
        **{name: expression for name, (_, expression) in agg_specs.items()},
    )
    aggregates = {
        name: expr(f"{function}({name})") for name, (function, _) in agg_specs.items()
    }

    # Every chunk gets a seed row that sorts first and carries the aggregate of all earlier chunks.
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = with_columns(
        chunked_df.groupBy(*keys, "_chunk").agg(*aliased_columns(**aggregates)),
        _seed="true",
        **{
            name: aggregate.over(prior_chunks_window)
            for name, aggregate in aggregates.items()
        },
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(desc("_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    seeded_df = chunked_df.unionByName(seeds, allowMissingColumns=True)
    aggregated_df = with_columns(
        seeded_df,
        **{
            name: aggregate.over(running_window)
            for name, aggregate in aggregates.items()
        },
    )
    return aggregated_df.filter("NOT _seed").drop("_chunk", "_seed")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_micros: int, **measures: str
) -> DataFrame:
    """Merge time spans within each group that overlap or are at most ``max_gap_micros`` apart.

    Spans run from ``first_ts`` to ``last_ts``. Each keyword maps a column to its aggregate
    function: ``sum``, ``min`` or ``max``. Callers should pre-aggregate raw events to one span per time
    bucket of roughly the gap's length, which bounds the number of rows in a chunk.
    """
    chunk_micros = max(max_gap_micros, MICROS_PER_SECOND) * _RANGE_BLOCK_SIZE
    bounds = spans.selectExpr(
        *keys,
        "unix_micros(first_ts) AS _from",
        "unix_micros(last_ts) AS _to",
        *measures,
    )

    # Replicate each span to every chunk it overlaps, keeping its measures only in the first.
    chunked_spans = expand_range(
        bounds, "_chunk", f"_from - pmod(_from, {chunk_micros})", "_to", chunk_micros
    )
    chunked_spans = with_columns(
        chunked_spans,
        **{name: f"IF(_chunk <= _from, {name}, NULL)" for name in measures},
    )
    merged_per_chunk = _merge_in_chunks(chunked_spans, keys, max_gap_micros, measures)

    # Only spans near a chunk boundary can continue in another chunk. Merge those in a shared NULL chunk.
    is_interior = f"_from - _chunk > {max_gap_micros} AND _chunk + {chunk_micros} - _to > {max_gap_micros}"
    merged_spans = _merge_in_chunks(
        with_columns(merged_per_chunk, _chunk=f"IF({is_interior}, _chunk, NULL)"),
        keys,
        max_gap_micros,
        measures,
    )
    return merged_spans.selectExpr(
        *keys,
        "timestamp_micros(_from) AS first_ts",
        "timestamp_micros(_to) AS last_ts",
        *measures,
    )


def _merge_in_chunks(
    spans: DataFrame, keys: Sequence[str], max_gap_micros: int, measures: dict[str, str]
) -> DataFrame:
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_from")
    max_prior_end = F.max("_to").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = expr(
        f"max(IF(_from - _reached <= {max_gap_micros}, NULL, _from))"
    ).over(chunk_window)
    aggregates = {name: f"{function}({name})" for name, function in measures.items()}
    return (
        spans.withColumn("_reached", max_prior_end)
        .withColumn("_opening", merged_start)
        .groupBy(*keys, "_chunk", "_opening")
        .agg(*aliased_columns(_to="max(_to)", **aggregates))
        .withColumnRenamed("_opening", "_from")
    )
