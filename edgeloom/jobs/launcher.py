"""Shared Python and command-line entry point for all jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import stored_graphs, text_dumps, weighted
from edgeloom.jobs.output import PREVIEW_ROWS
from edgeloom.session import build_session

JOBS = {
    "max-value": weighted.max_value,
    "cost-report": weighted.cost_report,
    "path-report": weighted.path_report,
    "shortest-paths": weighted.shortest_paths,
    "route-backbone": weighted.route_backbone,
    "social-graph": stored_graphs.social_graph,
    "pagerank": stored_graphs.pagerank,
    "merge-link-changes": stored_graphs.merge_link_changes,
    "link-history": stored_graphs.link_history,
    "title-search": stored_graphs.title_search,
    "partition-graph": stored_graphs.partition_graph,
    "link-ranking": text_dumps.link_ranking,
    "dump-to-rank-stats": text_dumps.dump_to_rank_stats,
    "import-dump": text_dumps.import_dump,
}

# Maps a job parameter's type annotation to the argparse settings for its command-line option.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"metavar": "PATH"},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "datetime | None": {"type": datetime.fromisoformat},
    "Sequence[float]": {"type": float, "nargs": "+"},
}


def run_job(spark: SparkSession, name: str | None, **options) -> DataFrame | None:
    """Run the job ``name`` and return its result, or ``None`` if it stopped early on request."""
    if name not in JOBS:
        raise ValueError(f"expected a job name among {', '.join(JOBS)}; got {name!r}")
    return JOBS[name](spark, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print a preview of its result."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    result_df = run_job(build_session(f"edgeloom {name}"), name, **options)
    if result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeloom", description="Graph jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is not parameter.KEYWORD_ONLY:
                continue
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation], **option_kwargs
            )
    return parser
