"""Run a predefined corpus query: ``python -m tideweir.llm QUERY TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tideweir.llm import queries
from tideweir.session import build_session

QUERIES = (
    queries.page_main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.top_inner_products,
    queries.source_divergences,
    queries.mixing_rates,
    queries.fill_in_middle_round_trip,
    queries.document_token_counts,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tideweir.llm", description="Run a ready-made corpus query."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tideweir {args.query.__name__}", args.master)
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
