"""Run a corpus query on a data folder, and write its result as Parquet."""

import argparse

from tillhouse.catalog import get_package_queries
from tillhouse.session import create_session


def main() -> None:
    """Parse command-line arguments and run the selected query."""
    queries = get_package_queries("llm")
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("data", help="the folder of corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    queries[args.query](create_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
