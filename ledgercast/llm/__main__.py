"""Command-line interface for the corpus queries."""

import argparse
from collections.abc import Sequence

from ledgercast.llm import queries
from ledgercast.session import build_session
from ledgercast.sources.folders import Location
from ledgercast.sources.published import publish_parquet

QUERIES = (
    queries.page_main_text,
    queries.archived_pages,
    queries.document_languages,
    queries.document_licenses,
    queries.personal_data,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.texts_without_repeats,
    queries.benchmark_contamination,
    queries.target_likeness,
    queries.source_mixture,
    queries.repaired_conversations,
    queries.conversation_edits,
    queries.training_triples,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ledgercast.llm",
        description="Publish a query on a folder of corpus tables.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder to publish in")
        subparser.set_defaults(query=query)
        if query is queries.training_triples:
            subparser.add_argument(
                "--anchors",
                default="true",
                help="SQL condition that picks them; all rows by default",
            )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    query_kwargs = {"anchors": args.anchors} if "anchors" in args else {}
    publish_parquet(
        args.query(spark, args.input, **query_kwargs),
        Location(spark, args.output) / args.name,
    )


if __name__ == "__main__":
    main()
