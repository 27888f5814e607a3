"""Runs one corpus query over a folder of tables and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tickmart.llm import queries
from tickmart.session import create_local_session, create_submit_session

QUERIES = (
    queries.shard_documents,
    queries.sanitize_personal_data,
    queries.tokenize_documents,
    queries.scan_secrets,
    queries.grade_documents,
    queries.score_with_language_model,
    queries.group_near_duplicates,
    queries.search_embedding_codes,
    queries.archive_pages,
    queries.find_benchmark_overlap,
    queries.rank_documents_for_items,
    queries.remove_repeated_passages,
    queries.list_shared_openings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickmart.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="the input tables"
        )
        subparser.add_argument(
            "--out", required=True, metavar="DIR", help="a new folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = create_local_session(args.local) if args.local else create_submit_session()
    args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
