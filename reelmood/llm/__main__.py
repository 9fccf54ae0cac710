"""Run a predefined corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmood.llm import queries
from reelmood.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_names = [
        name for name, func in functions if func.__module__ == queries.__name__
    ]
    parser = argparse.ArgumentParser(prog="reelmood.llm", description=__doc__)
    parser.add_argument("query", choices=query_names)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    getattr(queries, args.query)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
