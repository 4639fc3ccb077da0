"""Column names, schema definitions and input schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ByteType, FloatType, IntegralType, ShortType

Schema = dict[str, str]

WINDOW_KEY = ("capture_id", "window_start")
HOST_PAIR = ("src_addr", "dst_addr")

# The 33 numeric window features, in the column order of feature tables and feature CSV files.
NUMERIC_FEATURE_TYPES: Schema = {
    "all_pairs_count": "bigint",
    "internal_pairs_count": "bigint",
    "pairs_ratio": "double",
    "all_src_add_count": "bigint",
    "all_dst_add_count": "bigint",
    "all_src_ports_count": "bigint",
    "all_dst_ports_count": "bigint",
    "ports_ratio": "double",
    "all_packets_sum": "bigint",
    "internal_packets_sum": "bigint",
    "all_packets_count": "bigint",
    "all_small_packet_count": "bigint",
    "internal_packets_count": "bigint",
    "arp_count": "bigint",
    "internal_tcp_count": "bigint",
    "ssh_count": "bigint",
    "http_5xx_count": "bigint",
    "http_4xx_count": "bigint",
    "other_http_count": "bigint",
    "dst_src_address_ratio": "double",
    "packet_count_ratio": "double",
    "packet_sum_ratio": "double",
    "small_packet_ratio": "double",
    "arp_packet_ratio": "double",
    "tcp_packet_ratio": "double",
    "ssh_packet_ratio": "double",
    "all_packets_mean": "double",
    "internal_packets_mean": "double",
    "avg_packet_count_per_src_add": "double",
    "avg_packet_count_per_dst_add": "double",
    "avg_packet_count_per_src_port": "double",
    "avg_packet_count_per_dst_port": "double",
    "avg_packet_count_per_pair": "double",
}
NUMERIC_FEATURES = tuple(NUMERIC_FEATURE_TYPES)
PROTOCOL_LISTS = ("top_5_protocols", "top_5_internal_protocols")

# Features computed as the ratio of two other numeric features: (numerator, denominator).
RATIO_FEATURES = {
    "pairs_ratio": ("internal_pairs_count", "all_pairs_count"),
    "ports_ratio": ("all_dst_ports_count", "all_src_ports_count"),
    "dst_src_address_ratio": ("all_dst_add_count", "all_src_add_count"),
    "packet_count_ratio": ("internal_packets_count", "all_packets_count"),
    "packet_sum_ratio": ("internal_packets_sum", "all_packets_sum"),
    "small_packet_ratio": ("all_small_packet_count", "all_packets_count"),
    "arp_packet_ratio": ("arp_count", "all_packets_count"),
    "tcp_packet_ratio": ("internal_tcp_count", "internal_packets_count"),
    "ssh_packet_ratio": ("ssh_count", "all_packets_count"),
    "all_packets_mean": ("all_packets_sum", "all_packets_count"),
    "internal_packets_mean": ("internal_packets_sum", "internal_packets_count"),
    "avg_packet_count_per_pair": ("internal_packets_count", "internal_pairs_count"),
}

PREDICTION_COLUMNS = (
    "predicted_class_1",
    "predicted_class_2",
    "max_pred_val",
    "second_pred_val",
    "binary_prediction",
    "verdict",
)

PACKET_SCHEMA: Schema = {
    "capture_id": "bigint",
    "frame_no": "bigint",
    "ts": "timestamp",
    "protocol": "string",
    "src_addr": "string",
    "dst_addr": "string",
    "src_port": "int",
    "dst_port": "int",
    "length": "bigint",
    "http_method": "string",
    "http_status": "int",
}
DELIVERED_PACKET_SCHEMA: Schema = {**PACKET_SCHEMA, "received_at": "timestamp"}

LABELLED_WINDOW_SCHEMA: Schema = {
    "window_start": "timestamp",
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
    **dict.fromkeys(PROTOCOL_LISTS, "string"),
    "label": "string",
}
BASELINE_SCHEMA: Schema = {"row_id": "bigint", **LABELLED_WINDOW_SCHEMA}

CAPTURE_SCHEMA: Schema = {"capture_id": "bigint", "sensor": "string"}
ATTACK_RUN_SCHEMA: Schema = {
    "run_id": "bigint",
    "capture_id": "bigint",
    "label": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}
UPLOAD_SCHEMA: Schema = {
    "file_id": "bigint",
    "capture_id": "bigint",
    "file_no": "int",
    "file_name": "string",
    "uploaded_at": "timestamp",
}
CAPTURE_FILE_SCHEMA: Schema = {**UPLOAD_SCHEMA, "content": "binary"}
DISSECTED_FRAME_SCHEMA: Schema = {
    "capture_id": "bigint",
    "frame_no": "bigint",
    "sniff_time": "timestamp",
    "layers": "array<string>",
    "src_addr": "string",
    "dst_addr": "string",
    "length": "string",
    "tcp": "struct<srcport:string,dstport:string>",
    "udp": "struct<srcport:string,dstport:string>",
    "http": "struct<request_method:string,response_code:string>",
}
PACKET_LINE_SCHEMA: Schema = {
    "capture_id": "bigint",
    "line_no": "bigint",
    "line": "string",
}
FEATURE_FILE_SCHEMA: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "content": "string",
}
STORED_MODEL_SCHEMA: Schema = {
    "model_name": "string",
    "manifest": "string",
    "layers": "array<struct<activation:string,weights:array<array<float>>,bias:array<float>>>",
}
THREAT_CLASS_SCHEMA: Schema = {
    "label": "string",
    "class_no": "bigint",
    "description": "string",
}
PROTOCOL_RULE_SCHEMA: Schema = {
    "rule_no": "bigint",
    "transport": "string",
    "port": "int",
    "payload_prefix": "binary",
    "protocol": "string",
}
FEATURE_BOUNDS_SCHEMA: Schema = {
    "feature": "string",
    "min_value": "double",
    "max_value": "double",
}

# Narrower types that can be upcast to each declared type.
_WIDENS_FROM = {
    "int": (ByteType, ShortType),
    "bigint": (IntegralType,),
    "double": (IntegralType, FloatType),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select and cast the declared columns, or raise a ``SchemaError`` listing the mismatches in ``source_name``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, dtype in schema.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name].simpleString() != dtype and not isinstance(
            actual_types[name], _WIDENS_FROM.get(dtype, ())
        ):
            errors.append(f"{name} is {actual_types[name].simpleString()}, not {dtype}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
