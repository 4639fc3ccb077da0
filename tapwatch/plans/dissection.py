"""Jobs for TCP stream reassembly, application message parsing and threat detection based on those messages."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import aliased_columns, string_array_literal
from tapwatch.operators import alerts, reassembly, scoring, streams
from tapwatch.operators.decode import (
    DEFAULT_RULES,
    PORT_RULES,
    ProtocolRule,
    load_rules,
    number_frames,
)
from tapwatch.operators.features import window_features
from tapwatch.operators.messages import MESSAGE_LOG_COLUMNS, Messages
from tapwatch.operators.relational import null_safe_join
from tapwatch.operators.streams import BLOCK_BYTES, FRAME_KEY, STREAM_KEY
from tapwatch.operators.traffic import with_window
from tapwatch.plans.detection import (
    load_detector,
    score_and_write_alerts,
    load_windows_and_detector,
)
from tapwatch.plans.ingest import write_file_reports
from tapwatch.schemas import PREDICTION_COLUMNS, PROTOCOL_LISTS, WINDOW_KEY
from tapwatch.session import checkpoint, run_concurrently, output_folder, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import captures
from tapwatch.sources.archive import Archive
from tapwatch.sources.gelf import Sender
from tapwatch.sources.tables import Table

WEB_THREATS = ("SQL_injection", "Docker")


class Dissection:
    """Frames, streams, messages and labelled packets parsed from uploads. The last three are lazily computed and cached."""

    def __init__(
        self,
        uploads: DataFrame,
        rules: Sequence[ProtocolRule] = (),
        any_recorder: bool = True,
        block_bytes: int = BLOCK_BYTES,
    ):
        raw_records = captures.distribute_records(
            captures.get_latest_uploads(uploads), unpack=any_recorder
        )
        self.records = stage(
            reassembly.dissect(raw_records, rules, any_link=any_recorder)
        )
        self.frames = number_frames(captures.drop_status_rows(self.records))
        self._block_bytes = block_bytes

    @cached_property
    def rebuilt(self) -> streams.Reassembly:
        """The reassembled TCP streams."""
        return streams.reassemble(self.frames, self._block_bytes)

    @cached_property
    def messages(self) -> Messages:
        """The application messages parsed from the reassembled streams."""
        return Messages(self.rebuilt)

    @cached_property
    def packets(self) -> DataFrame:
        """The packet table, with protocol labels derived from application messages and conversation state."""
        return stage(
            reassembly.label_conversations(self.frames, self.rebuilt, self.messages)
        )


def reassemble_tcp_streams(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reassemble both directions of every TCP connection in the mixed archive and write ``stream_bytes``.

    Returns one row per stream, reporting retransmitted and missing data along with a payload checksum.
    """
    reassembled = Dissection(Archive(spark, data_dir).mixed_capture_files).rebuilt
    stream_bytes = reassembled.stretches.select(*STREAM_KEY, "position", "content")
    table = Table(spark, output_folder(spark, out), "stream_bytes")
    return run_concurrently(
        spark,
        lambda: streams.describe_streams(reassembled),
        lambda: table.write(stream_bytes),
    )[0]


def application_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every complete HTTP, JSON, TLS and RPC message in the mixed archive to ``messages`` and return the table."""
    messages = Dissection(Archive(spark, data_dir).mixed_capture_files).messages
    return Table(spark, output_folder(spark, out), "messages").write(
        messages.numbered().select(*MESSAGE_LOG_COLUMNS)
    )


def reassembled_protocol_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label archived frames using reassembled messages and conversation state, as a stateful dissector does."""
    return Dissection(
        Archive(spark, data_dir).capture_files, PORT_RULES, any_recorder=False
    ).packets


def detect_with_reassembly(
    spark: SparkSession,
    capture_folder: str,
    models_dir: str,
    baseline: str | None = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    rules: Sequence[ProtocolRule] = DEFAULT_RULES,
    sender: Sender | None = None,
) -> DataFrame:
    """Detect threats in a folder of captures in any supported format, using labels such as JSON, RPC and PORTMAP.

    The models were trained on these protocol labels, which require message reassembly. Writes the same
    tables as ``detect_threats_in_folder``. Returns each window's prediction, alert messages, protocol
    lists, and total and undecoded packet counts.
    """
    out = output_folder(spark, out)
    uploads = captures.list_uploads(spark, capture_folder)
    dissection = Dissection(uploads, rules)
    windows, detector, _ = run_concurrently(
        spark,
        lambda: checkpoint(window_features(dissection.packets, settings)),
        lambda: load_detector(spark, models_dir, baseline),
        lambda: write_file_reports(uploads, dissection.records, out),
    )
    undecoded_counts = (
        with_window(dissection.packets.filter("protocol = 'UNKNOWN'"), settings)
        .groupBy(*WINDOW_KEY)
        .count()
    )
    messages = score_and_write_alerts(windows, detector, uploads, out, settings, sender)
    enriched_messages = messages.join(windows, list(WINDOW_KEY)).join(
        undecoded_counts, list(WINDOW_KEY), "left"
    )
    count_columns = aliased_columns(
        packet_count="all_packets_count", undecoded_packets="coalesce(count, 0)"
    )
    return enriched_messages.select(
        *WINDOW_KEY,
        *count_columns,
        *PROTOCOL_LISTS,
        *PREDICTION_COLUMNS,
        *alerts.MESSAGE_COLUMNS,
    )


def web_attack_requests(
    spark: SparkSession,
    data_dir: str,
    threats: Sequence[str] = WEB_THREATS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the HTTP requests, with target and body, from mixed archive windows classified as web attacks."""
    archive = Archive(spark, data_dir)
    dissection = Dissection(
        archive.mixed_capture_files, load_rules(archive.protocol_rules)
    )
    predictions = scoring.predict_captures(
        *load_windows_and_detector(archive, settings, dissection.packets), settings
    )
    attack_windows = predictions.filter(
        f"array_contains({string_array_literal(threats)}, predicted_class_1)"
    )
    return find_requests_in_windows(
        dissection,
        attack_windows.selectExpr(*WINDOW_KEY, "predicted_class_1 AS threat_class"),
        settings,
    )


def find_requests_in_windows(
    dissection: Dissection, windows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the HTTP requests completed within ``windows``, joined with the columns of the matching window."""
    frame_columns = ("ts", "src_addr", "dst_addr", "dst_port")
    requests = dissection.messages.numbered().filter("http_method IS NOT NULL")
    windowed_requests = with_window(
        requests.join(dissection.frames.select(*FRAME_KEY, *frame_columns), FRAME_KEY),
        settings,
    )
    matched_requests = dissection.messages.with_bodies(
        stage(null_safe_join(windowed_requests, windows, WINDOW_KEY))
    )
    request_columns = ("http_method", "host", "target", "decoded_target", "body")
    return matched_requests.select(
        *STREAM_KEY,
        "message_no",
        *windows.drop("capture_id").columns,
        *frame_columns,
        *request_columns,
    )
