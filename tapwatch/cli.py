"""Network traffic analytics and threat detection on Apache Spark."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapwatch.operators.decode import DEFAULT_RULES, ProtocolRule, load_rules
from tapwatch.plans import (
    detection,
    dissection,
    evaluation,
    features,
    ingest,
    maintenance,
    profiling,
    traffic,
    training,
    triage,
)
from tapwatch.schemas import CAPTURE_SCHEMA, PROTOCOL_RULE_SCHEMA, enforce_schema
from tapwatch.session import build_session
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.gelf import Sender, tcp_sender
from tapwatch.sources.tables import Table
from tapwatch.streaming import hosts, uploads, windows
from tapwatch.streaming.feed import Feed
from tapwatch.streaming.ingest import start_packet_cleaning

_PLANS = (
    detection,
    dissection,
    evaluation,
    features,
    ingest,
    maintenance,
    profiling,
    traffic,
    training,
    triage,
)
# All jobs and reports that read from a data folder, keyed by name.
JOBS: dict[str, Callable[..., DataFrame | None]] = {
    name: job
    for module in _PLANS
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}

# Command-line options, keyed by the job parameter they set.
_OPTIONS: dict[str, dict[str, dict[str, Any]]] = {
    "data_dir": {"data_dir": {"help": "folder of the input tables"}},
    "capture_folder": {
        "capture_folder": {"help": "pcap or pcapng file, or folder of them"}
    },
    "csv_folder": {"csv_folder": {"help": "CSV file, or folder of them"}},
    "delivery": {
        "delivery": {
            "help": "a name for the delivery; one that was applied before is skipped"
        }
    },
    "packets": {"packets": {"help": "Parquet table of delivered packets"}},
    "captures": {
        "--captures": {
            "required": True,
            "help": "Parquet table of each capture's sensor",
        }
    },
    "models_dir": {
        "--models": {
            "dest": "models_dir",
            "required": True,
            "help": "folder of models and classes",
        }
    },
    "baseline": {
        "--baseline": {
            "help": "table or CSV that sets the scaling; default: the models' stored bounds"
        }
    },
    "scored": {
        "--scored": {
            "help": "output folder of store-scored-features; default: score the packets anew"
        }
    },
    "rules": {
        "--rules": {
            "help": "Parquet table of protocol rules; default: well-known ports"
        }
    },
    "any_recorder": {
        "--any-recorder": {
            "action": argparse.BooleanOptionalAction,
            "default": True,
            "help": "read gzip files and Linux cooked, raw IP and loopback frames as well as Ethernet",
        }
    },
    "sender": {
        "--gelf": {
            "metavar": "HOST:PORT",
            "help": "also send alerts to this GELF TCP input",
        }
    },
    "feed": {
        "source": {"help": "folder in which new files appear"},
        "--checkpoint": {"required": True, "help": "folder of the stream's progress"},
        "--out": {"required": True, "help": "output folder"},
        "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
        "--interval-seconds": {
            "type": int,
            "help": "keep watching; default: process what is there and stop",
        },
    },
    "settings": {
        f"--{field.name.replace('_', '-')}": {
            "type": field.type,
            "default": field.default,
            "help": "default: %(default)s",
        }
        for field in dataclasses.fields(Settings)
        if field.type is not bool
    },
}
_OPTIONS["detector"] = _OPTIONS["models_dir"] | _OPTIONS["baseline"]

COMMANDS: dict[str, Callable[..., Any]] = {
    "detect": detection.detect_threats_in_folder,
    "detect-reassembled": dissection.detect_with_reassembly,
    "score-csv": detection.score_feature_folder,
    "ingest-captures": ingest.ingest_capture_folder,
    "ingest-packet-csv": ingest.ingest_packet_folder,
    "ingest-feature-csv": ingest.ingest_feature_folder,
    "merge-delivery": maintenance.merge_packet_delivery,
    "upsert-features": maintenance.upsert_window_features,
    "watch-alerts": windows.start_alerts,
    "watch-deadline-alerts": windows.start_deadline_alerts,
    "watch-incidents": windows.start_incidents,
    "watch-features": windows.start_window_features,
    "watch-captures": uploads.start_capture_files,
    "watch-capture-alerts": uploads.start_file_alerts,
    "watch-late-packets": start_packet_cleaning,
    "watch-scans": hosts.start_scan_watch,
    "watch-pairs": hosts.start_pair_inventory,
    "watch-conversations": hosts.start_conversations,
    **{name.replace("_", "-"): job for name, job in sorted(JOBS.items())},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving the options from the job's signature."""
    parser = argparse.ArgumentParser(prog="tapwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters:
            for option, kwargs in _OPTIONS.get(parameter, {}).items():
                subparser.add_argument(option, **kwargs)
        if "feed" not in parameters:
            subparser.add_argument(
                "--out", required="out" in parameters, help="output folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=10,
                metavar="ROWS",
                help="result rows to print",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. With ``--out``, a report that does not write its own output is saved under the job's name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(f"tapwatch {args.command}")
    job = COMMANDS[args.command]
    parameters = inspect.signature(job).parameters
    result = job(
        **{
            name: _resolve_argument(name, args, spark)
            for name in parameters
            if name in (*_OPTIONS, "spark", "out")
        }
    )

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        if args.out and "out" not in parameters:
            result = Table(spark, args.out, job.__name__).write(result)
        if args.show:
            result.show(args.show, truncate=80)


def _resolve_argument(name: str, args: argparse.Namespace, spark: SparkSession) -> Any:
    match name:
        case "spark":
            return spark
        case "settings":
            return dataclasses.replace(
                DEFAULTS, **_get_dataclass_options(Settings, args)
            )
        case "feed":
            return Feed(**_get_dataclass_options(Feed, args))
        case "detector":
            return detection.load_detector(spark, args.models_dir, args.baseline)
        case "packets":
            return spark.read.parquet(args.packets)
        case "captures":
            return enforce_schema(
                spark.read.parquet(args.captures), CAPTURE_SCHEMA, args.captures
            )
        case "rules":
            return _load_protocol_rules(spark, args.rules)
        case "sender":
            return _sender(args.gelf)
    return getattr(args, name)


def _get_dataclass_options(cls: type, args: argparse.Namespace) -> dict[str, Any]:
    return {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(cls)
        if field.name in args
    }


def _load_protocol_rules(
    spark: SparkSession, path: str | None
) -> Sequence[ProtocolRule]:
    return (
        load_rules(enforce_schema(spark.read.parquet(path), PROTOCOL_RULE_SCHEMA, path))
        if path
        else DEFAULT_RULES
    )


def _sender(address: str | None) -> Sender | None:
    if not address:
        return None
    host, _, port = address.rpartition(":")
    return tcp_sender(host, int(port))
