"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from paygrain.llm import queries
from paygrain.operators.staging import drop_all_staged_tables
from paygrain.session import cluster_session, local_session

QUERIES = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copy_components,
    queries.repeated_passages,
    queries.nearest_vectors,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.ring_shards,
    queries.training_order,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m paygrain.llm", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="the folder of the input tables")
        subparser.add_argument("result", help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = local_session(args.local) if args.local else cluster_session()
    try:
        args.query(spark, args.data).write.parquet(args.result)
    finally:
        drop_all_staged_tables(spark)


if __name__ == "__main__":
    main()
