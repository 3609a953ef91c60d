"""Run a query on the corpus tables: ``python -m perilbook.llm NAME --data TABLES``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from perilbook.llm import queries
from perilbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    parser = ArgumentParser(
        prog="python -m perilbook.llm",
        description="Prepare a text corpus for training.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--output", help="new folder for the whole result; otherwise a preview"
            )
            subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    df = args.query(build_session(args.master), args.data)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


if __name__ == "__main__":
    main()
