"""Read folders of raw files into DataFrames: file listings, numbered lines and path tags."""

import io
import itertools
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapwatch.functions.expressions import with_columns, aliased_columns, quoted
from tapwatch.session import stage
from tapwatch.sources import filesystem

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRY_DDL = "path string, is_folder boolean, size bigint, modified_at timestamp"
_ENTRIES_PER_PAGE = 10_000
# Marker, checksum and temporary files that writers create alongside their output.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\..*\.crc|\.partial-.*|.*\._COPYING_", re.DOTALL
)
# CSV paths that Spark's readers skip because a path component starts with a dot or an underscore.
_HIDDEN_CSV = r"(?is)(?:^|/)(?:\.|_(?![^/]*=)).*\.csv\z"
_LINE_SCHEMA = pa.schema(
    {"path": pa.string(), "line_no": pa.int64(), "line": pa.binary()}
)


def path_tag(name: str) -> str:
    """Return SQL that extracts the number from a ``name=123`` tag in a folder or file name in ``path``."""
    return rf"try_cast(regexp_extract(path, r'(?:^|[/,]){name}=(-?\d+)') AS bigint)"


def stable_id_sql(key_expr: str) -> str:
    """Return SQL that hashes a string key to a deterministic, non-negative ID."""
    return f"shiftrightunsigned(xxhash64({key_expr}), 1)"


def relative_path(uri: str, root: str) -> str:
    """Return SQL for a file's path relative to the fully qualified folder ``root``."""
    normalize_template = "regexp_replace({}, '^file:/+', 'file:/')"
    return f"substring({normalize_template.format(uri)}, length({normalize_template.format(quoted(root))}) + 2)"


def list_files(spark: SparkSession, folder: str, only: str = "true") -> DataFrame:
    """Recursively list the files in a folder that match the SQL predicate ``only``.

    Returns a snapshot with ``uri``, relative ``path``, ``size`` and ``modified_at``. Folders at each
    depth are listed in parallel, in pages. Unlike Spark's file sources, this includes empty files and
    names starting with a dot or an underscore; only marker, checksum and temporary files are skipped.
    ``folder`` may also point to a single file.
    """
    root = filesystem.qualify_path(spark, folder)
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(folder)
    root, start_path = (
        root.rsplit("/", 1) if filesystem.is_file(spark, root) else (root, "")
    )

    def iter_entries(paths: list[str]) -> Iterator[tuple]:
        base_path = filesystem.get_arrow_fs_and_path(root)[1]
        for info in (
            info
            for path in paths
            for info in filesystem.list_from_task(f"{root}/{path}")
        ):
            if not _IGNORED_FILE_PATTERN.fullmatch(info.base_name):
                mtime_ms = (info.mtime_ns or 0) // 10**6
                yield info.path[len(base_path) :].lstrip(
                    "/"
                ), not info.is_file, info.size, mtime_ms * 1000

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in itertools.batched(
                iter_entries(batch["path"].to_pylist()), _ENTRIES_PER_PAGE
            ):
                yield pa.record_batch(list(zip(*page)), _ENTRY_SCHEMA)

    listings = []
    folders = spark.range(1, numPartitions=1).select(lit(start_path).alias("path"))
    while folders is not None:
        observation = Observation()
        entries = folders.mapInArrow(list_level, _ENTRY_DDL).filter(
            f"is_folder OR {only}"
        )
        listings.append(
            stage(
                entries.observe(
                    observation, *aliased_columns(folders="count_if(is_folder)")
                )
            )
        )
        subfolders = (
            listings[-1]
            .filter("is_folder")
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )
        folders = subfolders if observation.get["folders"] else None
    files = reduce(DataFrame.union, listings).filter("NOT is_folder").drop("is_folder")
    return with_columns(files, uri=f"{quoted(root + '/')} || path")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file, or all files under a folder, as rows of ``path``, 1-based ``line_no`` and ``line``.

    Large files are read in splits. A line's number is its position in its split plus the line counts
    of the file's preceding splits, so no task has to load a whole file. Paths with a component that
    starts with a dot or an underscore are skipped, except for ``.csv`` files.
    """
    text_df = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(location)
    indexed_lines = text_df.select(
        *aliased_columns(
            path="_metadata.file_path",
            split_start="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            line=r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
        )
    )
    lines = stage(indexed_lines)
    splits = lines.groupBy("path", "split_start").agg(
        *aliased_columns(last_place="max(place)", line_count="count(*)")
    )
    cumulative_lines = F.sum("line_count").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    offsets = splits.select(
        "path", "split_start", (cumulative_lines - col("last_place")).alias("offset")
    )
    numbered_lines = lines.join(offsets, ["path", "split_start"]).selectExpr(
        "path", "place + offset AS line_no", "line"
    )
    if filesystem.count_files(spark, location) <= len(text_df.inputFiles()):
        return numbered_lines
    return numbered_lines.union(
        _read_lines_paged(list_files(spark, location, f"path RLIKE r'{_HIDDEN_CSV}'"))
    )


def _read_lines_paged(files: DataFrame) -> DataFrame:
    """Read the listed files like ``read_lines``, streaming each file in pages within a single task."""

    def iter_lines(uri: str) -> Iterator[tuple]:
        fs, path = filesystem.get_arrow_fs_and_path(uri)
        with io.BufferedReader(fs.open_input_stream(path)) as stream:
            for line_no, line in enumerate(stream, 1):
                content = line.removeprefix(BOM_UTF8) if line_no == 1 else line
                yield uri, line_no, content.removesuffix(b"\n").removesuffix(b"\r")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for line in iter_lines(uri)
        )
        for page in itertools.batched(lines, _ENTRIES_PER_PAGE):
            yield pa.record_batch(list(zip(*page)), _LINE_SCHEMA)

    partitioned_uris = files.select("uri").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "uri"
    )
    return with_columns(
        stage(
            partitioned_uris.mapInArrow(
                read_partition, "path string, line_no bigint, line binary"
            )
        ),
        line="string(line)",
    )
