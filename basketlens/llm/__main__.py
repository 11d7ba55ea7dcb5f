"""CLI entry point: ``python -m basketlens.llm <query> --tables <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from basketlens.llm import queries
from basketlens.session import build_session

QUERIES = [
    queries.url_verdicts,
    queries.page_main_texts,
    queries.document_languages,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.pseudonymised_texts,
    queries.token_round_trip,
    queries.shard_assignments,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. Cluster configuration comes from ``spark-submit`` or the Spark defaults."""
    parser = argparse.ArgumentParser(
        "basketlens.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument(
            "--tables", required=True, help="folder with each <name>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
