"""Command-line interface for the corpus queries: ``python -m cotaste.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from cotaste.llm import queries
from cotaste.session import create_session_builder
from cotaste.sources.writers import require_safe_overwrite, write_table

QUERIES = (
    queries.url_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.document_languages,
    queries.license_findings,
    queries.secret_findings,
    queries.token_round_trip,
    queries.packed_sequences,
    queries.benchmark_matches,
    queries.conversation_trie,
    queries.source_mix,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query over a folder of tables, and write its result as a Parquet table."""
    parser = argparse.ArgumentParser(prog="cotaste.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.set_defaults(query=query)
    args = parser.parse_args(arguments)
    spark = create_session_builder(args.query.__name__).getOrCreate()
    require_safe_overwrite(spark, args.output)
    write_table(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
