"""Run one corpus query over a data folder: ``python -m clicktide.llm NAME --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from clicktide.llm import queries
from clicktide.session import get_or_create_session

QUERIES = (
    queries.url_verdicts,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.personal_data,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write or preview its result."""
    parser = argparse.ArgumentParser(prog="python -m clicktide.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        query_parser.add_argument(
            "--data", required=True, help="folder with the Parquet tables"
        )
        query_parser.add_argument(
            "--output", help="new Parquet folder; else a preview prints"
        )
        query_parser.set_defaults(query=query)
    options = parser.parse_args(argv)

    result = options.query(get_or_create_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
