"""Predicates and labels over the columns of a packet table. Predicates never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

from tapwatch.functions.expressions import quoted
from tapwatch.functions.times import MICROS_PER_SECOND, floor_time
from tapwatch.settings import DEFAULTS, Settings

PAIR_SEPARATOR = " -> "

HAS_ADDRESSES = "src_addr IS NOT NULL AND dst_addr IS NOT NULL"

# Predicates that flag unusual HTTP packets, keyed by the reason shown in reports.
UNUSUAL_HTTP = {
    "5xx": "(http_status >= 500 AND http_status <= 599) <=> true",
    "4xx": "(http_status >= 400 AND http_status <= 499) <=> true",
    "other_method": "(http_method NOT IN ('', 'GET', 'POST')) <=> true",
}


def in_subnet(address: str, settings: Settings = DEFAULTS) -> Column:
    """Check whether the address is in the monitored subnet."""
    return expr(
        f"{address} IS NOT NULL AND startswith({address}, {quoted(settings.subnet_prefix)})"
    )


def is_internal(settings: Settings = DEFAULTS) -> Column:
    """Check whether the packet is internal to the subnet. ARP always is, although it carries no IP addresses."""
    dst_in_subnet = in_subnet("dst_addr", settings)
    if settings.loose_destination:
        prefix = quoted(settings.subnet_prefix[:-1])
        dst_in_subnet = expr(
            f"dst_addr IS NOT NULL AND startswith(dst_addr, {prefix}) AND dst_addr != {prefix}"
        )
    return (in_subnet("src_addr", settings) & dst_in_subnet) | expr(
        "protocol IS NOT NULL AND startswith(protocol, 'ARP')"
    )


def is_small(settings: Settings = DEFAULTS) -> Column:
    """Check whether the frame is shorter than the small-packet limit."""
    return expr(f"length IS NOT NULL AND length < {settings.small_packet_limit}")


def is_late(deadline_seconds: int, settings: Settings = DEFAULTS) -> Column:
    """Check whether the packet reached the collector more than ``deadline_seconds`` after its window ended."""
    elapsed_micros = unix_micros("received_at") - unix_micros(
        floor_time("ts", settings.window_seconds)
    )
    return (
        elapsed_micros
        > (settings.window_seconds + deadline_seconds) * MICROS_PER_SECOND
    ).eqNullSafe(True)


def format_address_pair() -> Column:
    """Format the address pair as ``source -> destination``, leaving null addresses blank."""
    return expr(
        f"concat(coalesce(src_addr, ''), '{PAIR_SEPARATOR}', coalesce(dst_addr, ''))"
    )


def split_address_pair(pair: str) -> tuple[Column, Column]:
    """Split a pair into source and destination at the first separator. Empty addresses become null."""
    source, destination = (
        expr(f"nullif(get(split({pair}, '{PAIR_SEPARATOR}', 2), {i}), '')")
        for i in (0, 1)
    )
    return source, destination


def highest_layer(layers: str) -> Column:
    """Return the innermost layer in upper case, falling back to the previous one if it is undissected data."""
    last, previous = (f"upper(try_element_at({layers}, {index}))" for index in (-1, -2))
    return expr(f"nullif(IF(startswith({last}, 'DATA'), {previous}, {last}), '')")
