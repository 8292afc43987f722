"""Run a predefined corpus plan: ``python -m stoplake.llm <plan> <data folder> <output folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stoplake.llm.plans import PLANS
from stoplake.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its full result as Parquet to a new folder."""
    parser = argparse.ArgumentParser(
        prog="python -m stoplake.llm",
        description="Scan, de-duplicate, filter, mix, shard or archive a text corpus.",
        epilog="\n".join(f"{name:20}{plan.__doc__}" for name, plan in PLANS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, pages.parquet or benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_or_create_session(
        f"stoplake-{args.plan}"
    )
    PLANS[args.plan](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
