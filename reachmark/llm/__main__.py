"""Run a corpus query and publish its result as Parquet: ``python -m reachmark.llm``."""

import argparse

from reachmark.llm.queries import QUERIES
from reachmark.session import build_session
from reachmark.sources.folders import Folder
from reachmark.sources.publishing import publish_parquet


def main() -> None:
    """Parse the arguments, start a Spark session and run the query."""
    parser = argparse.ArgumentParser(prog="reachmark.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder of NAME.parquet tables")
    parser.add_argument(
        "output", help="a folder that is new, or written by this command before"
    )
    options = parser.parse_args()
    with build_session() as spark:
        result_df = QUERIES[options.query](spark, options.data_dir)
        publish_parquet(result_df, Folder(spark, options.output))


if __name__ == "__main__":
    main()
