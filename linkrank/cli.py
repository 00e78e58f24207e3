"""Command-line interface: ``python -m linkrank COMMAND ...``.

Each command maps to a job function, and its arguments are derived from the function's signature.
Required parameters become positional arguments, and parameters with defaults become options.
DataFrame parameters are passed as paths to Parquet tables.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkrank import storage
from linkrank.jobs import (
    edge_tables,
    file_ranking,
    loading,
    scoring,
    streams,
    table_ranking,
    triangle_counts,
)
from linkrank.models.recommender import recommend_followees
from linkrank.queries.catalog import ANALYSES
from linkrank.session import build_session

log = logging.getLogger(__name__)


def analyze(spark: SparkSession, analysis: str, data_dir: str, output: str) -> None:
    """Run a built-in analysis on a data directory and write the result as a Parquet table."""
    storage.require_absent(spark, output)
    ANALYSES[analysis](spark, data_dir).write.parquet(output)


COMMANDS: dict[str, Callable] = {
    "generate-chains": file_ranking.generate_chain_files,
    "rank-chains": table_ranking.rank_chains,
    "rank-files": file_ranking.rank_adjacency_files,
    "rank-files-resumably": file_ranking.rank_adjacency_files_resumably,
    "rank-network": table_ranking.rank_network,
    "rank-sink-edges": table_ranking.rank_sink_edges,
    "refresh-ranks": table_ranking.refresh_ranks,
    "merge-ranks": table_ranking.merge_fresh_ranks,
    "backfill-quarters": table_ranking.backfill_quarters,
    "count-triangles": triangle_counts.count_file_triangles,
    "count-verified-triangles": triangle_counts.count_verified_triangles,
    "load-adjacency": loading.load_adjacency_files,
    "validate-adjacency": loading.validate_adjacency_files,
    "adjacency-to-edges": loading.convert_adjacency_files,
    "export-adjacency": loading.export_adjacency_files,
    "load-followers": loading.load_follower_lists,
    "load-rank-runs": loading.load_rank_runs,
    "merge-follows": edge_tables.merge_follow_changes,
    "add-sink": edge_tables.add_sink_edges,
    "peel-dangling": edge_tables.peel_dangling_vertices,
    "score-spam": scoring.write_spam_scores,
    "score-follow-backs": scoring.write_follow_back_scores,
    "recommend": recommend_followees,
    "stream-adjacency": streams.stream_adjacency_files,
    "stream-events": streams.stream_follow_events,
    "stream-triangles": streams.stream_triangles,
    "analyze": analyze,
}

_CHOICES = {"analysis": sorted(ANALYSES), "report": sorted(streams.EVENT_REPORTS)}

# This command is expected to write a single file, but its job defaults to writing in parallel.
_DEFAULTS = {"rank-chains": {"single_file": True}}


def _add_parameter_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = _get_parameter_type(parameter)
    option = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": str if param_type is DataFrame else param_type}
    if parameter.name in _CHOICES:
        choices = _CHOICES[parameter.name]
        kwargs.update(choices=choices, metavar=parameter.name, help=", ".join(choices))
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping ``X | None`` to ``X``."""
    return (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "linkrank", description="Link analysis on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            if _get_parameter_type(parameter) is not SparkSession:
                _add_parameter_argument(subparser, parameter)
        subparser.set_defaults(**_DEFAULTS.get(name, {}))
    return parser


def _run_job(spark: SparkSession, job: Callable, args: argparse.Namespace) -> None:
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        value = (
            spark
            if _get_parameter_type(parameter) is SparkSession
            else getattr(args, name)
        )
        is_table_path = (
            _get_parameter_type(parameter) is DataFrame and value is not None
        )
        job_kwargs[name] = spark.read.parquet(value) if is_table_path else value
    job(**job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    try:
        _run_job(
            build_session(f"linkrank {args.command}"), COMMANDS[args.command], args
        )
    except (ValueError, FileExistsError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
