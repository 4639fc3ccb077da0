"""Labelled feature CSV files: an index, the window start, 33 numeric features, two protocol lists and a label."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, from_csv
from pyspark.sql.types import StructType

from tapwatch.functions.expressions import with_columns, aliased_columns, evaluate_once
from tapwatch.functions.numbers import is_finite
from tapwatch.functions.times import parse_utc
from tapwatch.schemas import (
    FEATURE_FILE_SCHEMA,
    LABELLED_WINDOW_SCHEMA,
    NUMERIC_FEATURE_TYPES,
    NUMERIC_FEATURES,
    PROTOCOL_LISTS,
    enforce_schema,
    to_ddl,
)
from tapwatch.sources.exports import filter_valid_rows
from tapwatch.sources.folders import path_tag, read_lines, stable_id_sql
from tapwatch.sources.tables import Table

_CSV_COLUMNS = ("row_name", *LABELLED_WINDOW_SCHEMA)
_DECIMAL = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_QUOTED_FIELD = r'(?<![^,])(?:"[^"]*+")++'
_PARSER_MAX_COLUMNS = 20_000
_ACRONYMS = ("arp", "tcp", "ssh", "http")
_CSV_OPTIONS = {
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
_ROWS_PER_FILE = 500_000


def header_name(feature: str) -> str:
    """Convert a feature name to its CSV header, e.g. ``internal_tcp_count`` to ``Internal_TCP_count``."""
    name = "_".join(
        word.upper() if word in _ACRONYMS else word for word in feature.split("_")
    )
    return name[0].upper() + name[1:]


HEADER = ("", "Date", *map(header_name, (*NUMERIC_FEATURES, *PROTOCOL_LISTS)), "class")


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode CSV text stored in a table into numbered lines, repartitioned so each file is parsed in parallel."""
    lines = enforce_schema(files, FEATURE_FILE_SCHEMA, "feature files").selectExpr(
        "file_id", "file_name", r"posexplode(split(content, r'\r?\n')) AS (place, line)"
    )
    numbered_lines = lines.selectExpr(
        "file_id", "file_name", "place + 1L AS line_no", "line"
    )
    return numbered_lines.repartition("file_id", expr("line_no DIV 256"))


def read_feature_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read numbered lines from a CSV file or folder. A ``file_id=7`` path tag sets a file's ID."""
    file_id = f"coalesce({path_tag('file_id')}, {stable_id_sql('path')})"
    return read_lines(spark, location).select(
        *aliased_columns(file_id=file_id, file_name="path"), "line_no", "line"
    )


def validate_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line, returning its ``raw`` text and a ``reason`` that is null unless it is malformed.

    Empty lines and headers are skipped. Fields are read as strings first, because Spark's numeric
    parser also accepts ``NaN``, ``Infinity`` and surrounding whitespace.
    """
    data_lines = lines.filter("line != '' AND NOT startswith(line, ',Date,')")
    # A line with too many fields makes the CSV parser fail the whole task, so replace it before parsing.
    delimiter_count = f"regexp_count(regexp_replace(line, r'{_QUOTED_FIELD}', ''), ',')"
    csv_fields = from_csv(
        expr(
            f"IF(length(line) < {_PARSER_MAX_COLUMNS} OR {delimiter_count} < {_PARSER_MAX_COLUMNS}, line, ',')"
        ),
        to_ddl(dict.fromkeys((*_CSV_COLUMNS, "malformed"), "string")),
        {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )
    numeric_fields = ", ".join(f"cells.{name}" for name in NUMERIC_FEATURES)
    is_decimal = f"cell RLIKE r'{_DECIMAL}' AND {is_finite('try_cast(cell AS double)')}"
    reason = f"""CASE
        WHEN cells.malformed IS NOT NULL THEN 'wrong_cell_count'
        WHEN cells.window_start IS NOT NULL AND window_start IS NULL THEN 'bad_date'
        WHEN NOT forall(array({numeric_fields}), cell -> cell IS NULL OR {is_decimal}) THEN 'bad_number' END"""
    parsed_df = with_columns(
        with_columns(data_lines, cells=evaluate_once(csv_fields)),
        window_start=parse_utc("cells.window_start"),
    )
    return parsed_df.selectExpr(
        "file_id",
        "file_name",
        "line_no",
        "window_start",
        *(f"try_cast(cells.{name} AS double) AS {name}" for name in NUMERIC_FEATURES),
        *(f"cells.{name}" for name in (*PROTOCOL_LISTS, "label")),
        "line AS raw",
        f"{reason} AS reason",
    )


def stored_windows(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as labelled windows, keyed by ``file_id`` and ``line_no``."""
    return filter_valid_rows(validated_df).drop("file_name")


class FeatureCsvTable(Table):
    """A table of labelled capture windows, stored as feature CSV files with a header.

    The index column has the format ``<capture_id>:<row_index>``, so a line can be traced to its capture
    even after files have been concatenated.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        csv_df = df.selectExpr(
            "concat(capture_id, ':', row_index)", *LABELLED_WINDOW_SCHEMA
        ).toDF(*HEADER)
        return csv_df.write.format("csv").options(
            header=True,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=_ROWS_PER_FILE,
            **_CSV_OPTIONS,
        )

    def _load(self, schema: StructType, folders: list[str]) -> DataFrame:
        csv_schema = to_ddl(
            {"row_name": "string", **LABELLED_WINDOW_SCHEMA, **NUMERIC_FEATURE_TYPES}
        )
        reader = self.spark.read.schema(csv_schema).options(
            header=True, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )
        return with_columns(
            reader.csv(folders),
            capture_id="bigint(split_part(row_name, ':', 1))",
            row_index="bigint(split_part(row_name, ':', 2))",
        ).select(*schema.names)
