"""Command-line interface: ``python -m wordheft <command>``. Exits non-zero on any failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wordheft.functions.layouts import LAYOUTS
from wordheft.functions.profiles import PROFILES
from wordheft.operators.reconcile import diff_results
from wordheft.plans.background import load_background
from wordheft.plans.catalog import discover_jobs
from wordheft.plans.folders import FOLDER_RUNS, score_folders
from wordheft.plans.scoring import score_table
from wordheft.session import session_builder
from wordheft.sources.filesystem import validate_no_path_overlap
from wordheft.sources.folders import watch_folders
from wordheft.sources.scratch import cleanup_scratch_folders, snapshot
from wordheft.sources.stages import read_stage
from wordheft.sources.tables import repartition_small_input, write_table
from wordheft.streaming.scores import FileScoreStream


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = session_builder(f"wordheft {options.command}").getOrCreate()
    try:
        return options.handler(spark, options) or 0
    finally:
        cleanup_scratch_folders()


def _score_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each folder of text files independently and write the results as sorted text."""
    run_config = FOLDER_RUNS[options.profile]
    score_folders(spark, options.folders, options.output, run_config, options.unpack)


def _score_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a single folder with the split profile and write the results as sorted text."""
    score_folders(spark, [options.folder], options.output, FOLDER_RUNS["split"])


def _score_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a Parquet table with the columns doc_id and text."""
    validate_no_path_overlap(spark, options.output, [options.table])
    docs = repartition_small_input(spark.read.parquet(options.table))
    score_table(docs, options.output, PROFILES[options.profile], options.by)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each file that lands in a subfolder of ROOT, against a background vocabulary."""
    validate_no_path_overlap(spark, options.output, [options.root])
    job = FileScoreStream(
        spark, options.output, load_background(spark, options.data_dir)
    )
    job.start(watch_folders(spark, options.root), options.interval).awaitTermination()


def _diff(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare two stored stages or results; the exit status is 1 if they differ."""
    layout = LAYOUTS[options.layout]
    actual, expected = (
        read_stage(spark, path, layout, options.by, strict=not options.skip_invalid)
        for path in (options.actual, options.expected)
    )
    join_keys = [*options.by, "doc_id", "word"]
    exit_code = 0
    for value_col in layout.values:
        differences = snapshot(
            diff_results(actual, expected, join_keys, value_col, options.tolerance)
        )
        print(f"{value_col}: {differences.rows} differences")
        if differences.rows:
            differences.frame.show(truncate=40)
            exit_code = 1
    return exit_code


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job on a folder of tables and write its result to OUTPUT/result."""
    validate_no_path_overlap(spark, options.output, [options.data_dir])
    job = discover_jobs()[options.job]
    param_names = list(inspect.signature(job).parameters)[1:]
    result_df = job(spark, **{name: getattr(options, name) for name in param_names})
    write_table(result_df, f"{options.output}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wordheft", description="Word weights for large corpora."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    folders = add_command("score-folders", _score_folders)
    folders.add_argument("folders", nargs="+")
    folders.add_argument("--profile", choices=FOLDER_RUNS, default="plain")
    folders.add_argument(
        "--unpack", action="store_true", help="unpack .gz, .bz2 and .deflate"
    )

    folder = add_command("score-folder", _score_folder)
    folder.add_argument("folder")

    table = add_command("score-table", _score_table)
    table.add_argument("table")
    table.add_argument("--profile", choices=PROFILES, default="plain")
    table.add_argument(
        "--by", action="append", default=[], help="column that separates corpora"
    )

    watch = add_command("watch", _watch)
    watch.add_argument("root")
    watch.add_argument(
        "data_dir", help="folder with the tables shard_words and vocab_shards"
    )
    watch.add_argument(
        "--interval", help='such as "1 minute"; by default stop when caught up'
    )

    for command_parser in (folders, folder, table, watch):
        command_parser.add_argument("--output", required=True)

    diff = add_command("diff", _diff)
    diff.add_argument("actual")
    diff.add_argument("expected")
    diff.add_argument("--layout", choices=LAYOUTS, default="score")
    diff.add_argument(
        "--by", action="append", default=[], help="name of the NAME=value subfolders"
    )
    diff.add_argument("--tolerance", type=float, default=1e-12)
    diff.add_argument(
        "--skip-invalid", action="store_true", help="ignore log lines and the like"
    )

    job_parsers = add_command("run", _run_job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            job_parsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir")
    parser.add_argument("--output", required=True)
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(default := parameter.default, (int, float)):
            flag = f"--{name.replace('_', '-')}"
            help_text = f"default {default}"
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
