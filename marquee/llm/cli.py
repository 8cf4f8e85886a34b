"""Command-line entry point for corpus queries."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.session import build_session
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import releasing_copies

Query = Callable[[SparkSession, str], DataFrame]


def main(queries: Mapping[str, Query], argv: Sequence[str] | None = None) -> None:
    """Run the query selected in `argv`, or the only one available, and publish the result under the query's name."""
    summaries = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        epilog=summaries, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    if len(queries) > 1:
        parser.add_argument("query", choices=queries, metavar="QUERY")
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents.parquet and embeddings.parquet",
    )
    parser.add_argument("--output", required=True, help="folder of the results")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    args = parser.parse_args(argv)
    name = getattr(args, "query", next(iter(queries)))
    spark = build_session(args.master)
    with releasing_copies():
        Outputs(spark, args.output).publish(name, queries[name](spark, args.data)).show(
            10
        )
