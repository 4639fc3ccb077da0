"""SQL fragments that read and write fields of binary network formats. Offsets are zero-based."""


def field(data: str, offset: int | str, size: int | str) -> str:
    """Extract ``size`` bytes at ``offset``, or fewer if the data is too short."""
    return f"substring({data}, {offset} + 1, {size})"


def read_uint(data: str, offset: int | str, size: int) -> str:
    """Read a big-endian unsigned integer of up to seven bytes. The caller must check that they were captured."""
    return f"bigint(conv(hex({field(data, offset, size)}), 16, 10))"


def starts_with(data: str, prefix: bytes) -> str:
    """Check whether the data starts with ``prefix``."""
    return f"{field(data, 0, len(prefix))} = X'{prefix.hex()}'"


def as_text(data: str) -> str:
    """Decode as ISO-8859-1, one character per byte, so that regexes can match any payload."""
    return f"decode({data}, 'ISO-8859-1')"


def word(number: str) -> str:
    """Encode the low 32 bits of a number as four big-endian bytes."""
    return f"unhex(lpad(hex(bigint({number}) & {0xFFFFFFFF}), 8, '0'))"


def mac_address(data: str, offset: int | str) -> str:
    """Format six bytes as a lower-case, colon-separated MAC address.

    The lambda also keeps its projection out of whole-stage code generation, which would fuse all of
    frame decoding into one method too large for the JVM to compile.
    """
    hex_octets = f"transform(sequence(0, 5), octet -> hex({field(data, f'{offset} + octet', 1)}))"
    return f"lower(array_join({hex_octets}, ':'))"


def format_ipv4_address(number: str) -> str:
    """Format a 32-bit integer as a dotted-decimal IPv4 address."""
    octets = ", ".join(
        f"string(shiftright({number}, {shift}) & 255)" for shift in (24, 16, 8, 0)
    )
    return f"concat_ws('.', {octets})"


def ipv6_address(data: str, offset: int | str) -> str:
    """Format sixteen bytes as a canonical IPv6 address (RFC 5952)."""
    hex_digits = f"lower(hex({field(data, offset, 16)}))"
    groups = f"regexp_replace({hex_digits}, '(.{{4}})(?!$)', '$1:')"
    trimmed = rf"regexp_replace({groups}, r'\b0+\B', '')"
    # Match the longest run of two or more zero groups, taking the first on a tie.
    longest_zero_run = r"^(.*?)(?:^|:)(0(?::0\b)++)(?::|$)(?!.*\b\2:0\b)"
    compressed = f"regexp_replace({trimmed}, r'{longest_zero_run}', '$1::')"
    is_ipv4_mapped = f"{field(data, offset, 12)} = X'00000000000000000000FFFF'"
    ipv4_mapped = (
        f"'::ffff:' || {format_ipv4_address(read_uint(data, f'{offset} + 12', 4))}"
    )
    return f"IF({is_ipv4_mapped}, {ipv4_mapped}, {compressed})"
