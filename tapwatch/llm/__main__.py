"""Run a corpus operator on its full input table and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapwatch.llm import queries
from tapwatch.session import build_session

JOBS = (
    queries.page_texts,
    queries.embedding_duplicates,
    queries.personal_data,
    queries.deduplicated_lines,
    queries.nearest_vectors,
    queries.token_digests,
    queries.text_duplicates,
    queries.license_report,
    queries.document_languages,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Fails if the output folder already exists."""
    parser = argparse.ArgumentParser(prog="python -m tapwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="folder of the tables documents, pages and embeddings"
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        spark or build_session(f"tapwatch {args.command}"), args.data_dir
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
