"""Readers for a deployment's input tables, each stored in a data directory as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapwatch import schemas
from tapwatch.functions.expressions import with_columns
from tapwatch.sources import feature_csv, filesystem
from tapwatch.sources.folders import stable_id_sql


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled training set from a ``.parquet`` table or from feature CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return schemas.enforce_schema(
            spark.read.parquet(path), schemas.BASELINE_SCHEMA, path
        )
    validated_df = feature_csv.validate_feature_lines(
        feature_csv.read_feature_lines(spark, path)
    )
    return with_columns(
        feature_csv.stored_windows(validated_df),
        row_id=stable_id_sql("file_id, line_no"),
    ).select(*schemas.BASELINE_SCHEMA)


class Archive:
    """Lazily loads the tables in a data directory and validates each against its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return filesystem.exists(self.spark, self.path(name))

    def table(self, name: str, schema: schemas.Schema) -> DataFrame:
        """Read the named table and enforce ``schema``, keeping only the declared columns."""
        return schemas.enforce_schema(
            self.spark.read.parquet(self.path(name)), schema, self.path(name)
        )

    @cached_property
    def packets(self) -> DataFrame:
        """One row per delivered packet. Rows with the same capture and frame number are duplicates."""
        return self.table("packets", schemas.PACKET_SCHEMA)

    @cached_property
    def delivered_packets(self) -> DataFrame:
        """Packets with their arrival time at the collector."""
        return self.table("packets", schemas.DELIVERED_PACKET_SCHEMA)

    @cached_property
    def captures(self) -> DataFrame:
        """The sensor that recorded each capture."""
        return self.table("captures", schemas.CAPTURE_SCHEMA)

    @cached_property
    def attack_runs(self) -> DataFrame:
        """The manually maintained log of simulated attacks."""
        return self.table("attack_runs", schemas.ATTACK_RUN_SCHEMA)

    @cached_property
    def capture_files(self) -> DataFrame:
        """Uploaded pcap and pcapng files, with their binary content."""
        return self.table("capture_files", schemas.CAPTURE_FILE_SCHEMA)

    @cached_property
    def mixed_capture_files(self) -> DataFrame:
        """Uploads from any capture tool (uncompressed or gzipped, mixed link types), with their binary content."""
        return self.table("mixed_capture_files", schemas.CAPTURE_FILE_SCHEMA)

    @cached_property
    def dissected_frames(self) -> DataFrame:
        """Packets parsed by an external dissector."""
        return self.table("dissected_frames", schemas.DISSECTED_FRAME_SCHEMA)

    @cached_property
    def packet_lines(self) -> DataFrame:
        """Raw lines from CSV exports of packet tables."""
        return self.table("packet_lines", schemas.PACKET_LINE_SCHEMA)

    @cached_property
    def baseline(self) -> DataFrame:
        """The labelled training set, which also determines the scaling bounds."""
        return read_baseline(self.spark, self.path("baseline_windows"))

    @cached_property
    def feature_files(self) -> DataFrame:
        """Labelled feature CSV files, with their text content."""
        return self.table("feature_files", schemas.FEATURE_FILE_SCHEMA)

    @cached_property
    def checked_feature_lines(self) -> DataFrame:
        """Parsed and validated lines from the feature CSV files."""
        return feature_csv.validate_feature_lines(
            feature_csv.explode_lines(self.feature_files)
        )

    @cached_property
    def stored_windows(self) -> DataFrame:
        """Labelled windows from the valid feature CSV lines."""
        return feature_csv.stored_windows(self.checked_feature_lines)

    @cached_property
    def models(self) -> DataFrame:
        """Each model's manifest and weights."""
        return self.table("stored_models", schemas.STORED_MODEL_SCHEMA)

    @cached_property
    def classes(self) -> DataFrame:
        """The multiclass model's labels and their alert descriptions."""
        return self.table("threat_classes", schemas.THREAT_CLASS_SCHEMA)

    @cached_property
    def feature_bounds(self) -> DataFrame:
        """Precomputed scaling bounds, stored so that scoring does not need the baseline."""
        return self.table("feature_bounds", schemas.FEATURE_BOUNDS_SCHEMA)

    @cached_property
    def protocol_rules(self) -> DataFrame:
        """Rules for identifying the application-layer protocol of a raw frame."""
        return self.table("protocol_rules", schemas.PROTOCOL_RULE_SCHEMA)
