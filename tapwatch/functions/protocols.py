"""Parsing, formatting and one-hot encoding of ranked protocol lists.

A window has ten slots: five ranks over all traffic and five over internal traffic. Each slot sets
exactly one indicator, named after the slot and its protocol (``protocol_1_TCP``). An empty slot
is encoded as its own category (``i_protocol_5_``).
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tapwatch.functions.expressions import string_array_literal
from tapwatch.schemas import PROTOCOL_LISTS

# Maps each slot name to its source list column and index.
_SLOT_SOURCES = {
    f"{scope}_{rank}": (list_column, rank - 1)
    for scope, list_column in zip(("protocol", "i_protocol"), PROTOCOL_LISTS)
    for rank in range(1, 6)
}
SLOTS = tuple(_SLOT_SOURCES)


def parse_list(text: str) -> Column:
    """Parse a serialised comma- or space-separated list into an array. Null yields an empty array."""
    return expr(rf"""regexp_extract_all(coalesce({text}, ''), r"[^\[\]',\s]+", 0)""")


def format_list(items: str) -> Column:
    """A list in its stored form, such as ``['TCP', 'ARP']``."""
    return expr(
        rf"IF(size({items}) > 0, concat('[\'', array_join({items}, '\', \''), '\']'), '[]')"
    )


def slot_values() -> str:
    """Return SQL for the protocols in the ten slots. Slots past the end of their list are empty strings."""
    values = (
        f"coalesce(get({list_column}, {index}), '')"
        for list_column, index in _SLOT_SOURCES.values()
    )
    return f"array({', '.join(values)})"


def indicator_names() -> Column:
    """Return the names of a row's ten active indicators, in slot order, with single quotes removed."""
    name_lambda = r"(slot, protocol) -> concat(slot, '_', replace(protocol, '\''))"
    return expr(
        f"zip_with({string_array_literal(SLOTS)}, {slot_values()}, {name_lambda})"
    )


def get_slot_index(feature: str) -> int | None:
    """Return the index of an indicator's slot, or None if the feature is not an indicator."""
    return next(
        (index for index, slot in enumerate(SLOTS) if feature.startswith(f"{slot}_")),
        None,
    )
