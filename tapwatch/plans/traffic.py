"""Reports on archived traffic that do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from tapwatch.operators import decode, forensics, graphs, sketches, traffic
from tapwatch.session import output_folder
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import captures
from tapwatch.sources.archive import Archive
from tapwatch.sources.tables import Table


def packet_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report data quality per capture: duplicates, missing frames, clock jumps and empty windows."""
    return traffic.packet_quality(Archive(spark, data_dir).packets, settings)


def first_packets(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` frames of every capture as a preview of the archive."""
    return traffic.first_packets(Archive(spark, data_dir).packets, count)


def skip_first_packet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all packets except each capture's first frame, to match tables from readers that drop it."""
    return traffic.skip_first_packet(Archive(spark, data_dir).packets)


def internal_packets(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write traffic internal to the monitored subnet to ``internal_packets`` and return the table."""
    packets = traffic.internal_packets(Archive(spark, data_dir).packets, settings)
    return Table(spark, output_folder(spark, out), "internal_packets").write(packets)


def unusual_http_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packets counted by the HTTP features: error responses and requests with unusual methods."""
    return traffic.unusual_http_packets(Archive(spark, data_dir).packets)


def flow_counts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write traffic volume per source, destination, protocol and window to ``flows`` and return the table."""
    flows = traffic.flow_counts(Archive(spark, data_dir).packets, settings)
    return Table(spark, output_folder(spark, out), "flows").write(flows)


def protocol_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each window's full protocol distribution, ranked for both overall and internal traffic."""
    return traffic.protocol_histogram(Archive(spark, data_dir).packets, settings)


def traffic_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate traffic volume by sensor, hour and protocol, with subtotals."""
    archive = Archive(spark, data_dir)
    return traffic.traffic_rollup(archive.packets, archive.captures, settings)


def traffic_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every complete window, flagged if its packet count is far above its capture's recent level."""
    return traffic.traffic_spikes(Archive(spark, data_dir).packets, settings=settings)


def port_scan_windows(
    spark: SparkSession, data_dir: str, count: int = 25, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the complete windows that most resemble a port scan, across all captures."""
    return forensics.rank_port_scan_windows(
        Archive(spark, data_dir).packets, count, settings
    )


def port_scan_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify the source and target of each port scan."""
    return forensics.find_port_scan_sources(
        Archive(spark, data_dir).packets, settings=settings
    )


def host_sweeps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sources that probe many subnet hosts at once, and count the hosts that do not respond."""
    return forensics.find_host_sweeps(
        Archive(spark, data_dir).packets, settings=settings
    )


def ssh_bruteforce_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of SSH connections between two hosts, as evidence for a brute-force alert."""
    return forensics.find_ssh_bursts(Archive(spark, data_dir).packets)


def arp_claim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses claimed by multiple MAC addresses, as evidence for an ARP spoofing alert."""
    records = captures.cut_records(
        captures.get_latest_uploads(Archive(spark, data_dir).capture_files)
    )
    return forensics.find_arp_conflicts(
        decode.extract_arp_claims(captures.drop_status_rows(records))
    )


def http_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each HTTP response to its preceding request, to show which clients and methods cause errors."""
    return forensics.match_http_exchanges(Archive(spark, data_dir).packets)


def approx_window_cardinalities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of pairs, addresses and ports per window in bounded memory."""
    return sketches.window_cardinalities(Archive(spark, data_dir).packets, settings)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write host and pair sketches per sensor and day to ``daily_sketches``, then roll up the stored sketches."""
    archive = Archive(spark, data_dir)
    table = Table(spark, output_folder(spark, out), "daily_sketches")
    return sketches.roll_up_sketches(
        table.write(sketches.daily_sketches(archive.packets, archive.captures))
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate frame length quantiles per sensor and protocol, e.g. to check the small-packet threshold."""
    archive = Archive(spark, data_dir)
    return sketches.length_quantiles(archive.packets, archive.captures, settings)


def heavy_hitter_pairs(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the archive's most frequent host pairs without maintaining a count for every pair."""
    return sketches.heavy_hitters(Archive(spark, data_dir).packets, share)


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each capture's host graph, to check segmentation or scope an intrusion."""
    return graphs.host_components(Archive(spark, data_dir).packets)


def scan_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the internal hosts an intruder could have reached after a port scan, and when each became reachable."""
    packets = Archive(spark, data_dir).packets
    return graphs.scan_spread(
        packets, forensics.find_port_scan_sources(packets, settings=settings), settings
    )


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's PageRank over all observed traffic, to prioritise alerts."""
    return graphs.host_pagerank(Archive(spark, data_dir).packets)
