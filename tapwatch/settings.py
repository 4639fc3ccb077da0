"""Parameters shared by every job."""

from dataclasses import dataclass

# The only traffic class that is not a threat.
BENIGN_LABEL = "Regular_traffic"


@dataclass(frozen=True)
class Settings:
    """Configuration for traffic windowing, feature extraction, classification and storage.

    Attributes:
        window_seconds: Window duration. Windows are aligned to the Unix epoch.
        subnet_prefix: Literal string prefix of every address in the monitored subnet.
        small_packet_limit: Frames shorter than this many bytes count as small.
        list_size: Number of protocols in each ranked list.
        normal_below: Attack scores below this threshold are classified as normal.
        attack_above: Attack scores above this threshold are classified as an attack.
        loose_destination: Treat the prefix's last character as a wildcard for destination addresses, so
            that 172.20.10.5 matches 172.20.1. Only for comparison with older deployments.
        partition_hours: Time span of one partition of a stored table. A stream reads the file footers
            of every partition that a batch touches, so use a short span for high-volume streams.
    """

    window_seconds: int = 30
    subnet_prefix: str = "172.20.1."
    small_packet_limit: int = 100
    list_size: int = 5
    normal_below: float = 0.48
    attack_above: float = 0.52
    loose_destination: bool = False
    partition_hours: int = 24

    def __post_init__(self) -> None:
        for name in (
            "window_seconds",
            "small_packet_limit",
            "list_size",
            "partition_hours",
        ):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a positive whole number, not {value!r}"
                )
        if not self.subnet_prefix:
            raise ValueError("subnet_prefix must not be empty")
        if not 0 <= self.normal_below <= self.attack_above <= 1:
            raise ValueError(
                "thresholds must satisfy 0 <= normal_below <= attack_above <= 1"
            )


DEFAULTS = Settings()
