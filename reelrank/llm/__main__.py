"""Run one operator over an input directory: ``python -m reelrank.llm <plan> <input> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelrank.llm import plans
from reelrank.session import build_session

_PLANS = (
    plans.quality_rules,
    plans.language_id,
    plans.url_filter,
    plans.lm_scoring,
    plans.line_dedup,
    plans.near_dedup,
    plans.embedding_dedup,
    plans.source_mixing,
    plans.best_fit_packing,
    plans.chat_formatting,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result to a new Parquet directory."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.plan.__name__)
    examples = [spark.read.parquet(args.examples)] if "examples" in args else []
    args.plan(spark, args.input, *examples).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m reelrank.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in _PLANS:
        command = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        command.set_defaults(plan=plan)
        command.add_argument(
            "input", help="folder that holds the tables as <name>.parquet"
        )
        command.add_argument("output", help="new folder for the result")
        if plan is plans.url_filter:
            command.add_argument(
                "--examples", required=True, help="Parquet of url and blocked"
            )
    return parser


if __name__ == "__main__":
    main()
