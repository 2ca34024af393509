"""Run a corpus query on a data directory, and write the result to a new Parquet directory."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallywatch.llm import queries
from tallywatch.session import build_session

_QUERIES = (
    queries.language_predictions,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.page_texts,
    queries.secret_spans,
    queries.similar_fingerprints,
    queries.source_mix,
    queries.texts_without_boilerplate,
    queries.token_counts,
    queries.token_round_trips,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tallywatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
