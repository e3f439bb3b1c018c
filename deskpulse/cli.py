"""Command-line interface for listing jobs and running batch or streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from deskpulse.catalog import Job, get_all_jobs
from deskpulse.session import build_session
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets


def _build_parser(
    job_names: Sequence[str], streaming_job_names: Sequence[str]
) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data",
        required=True,
        help="folder of <table>.parquet inputs, or catalog:<database>",
    )
    common_parser.add_argument(
        "--targets",
        type=Targets.from_toml,
        default=DEFAULTS,
        help="TOML file of own targets",
    )

    parser = argparse.ArgumentParser(
        prog="deskpulse", description="Help-desk reporting and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job and show its result"
    )
    run_parser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument(
        "--output",
        help="folder for the job's stored tables and, in results/<job>, its result",
    )
    run_parser.add_argument(
        "--conversations-csv",
        help="CSV files to read instead of the table export_conversations",
    )
    run_parser.add_argument(
        "--events-csv", help="CSV files to read instead of the table export_parts"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[common_parser],
        help="keep a stored result live as files land",
    )
    follow_parser.add_argument("job", choices=streaming_job_names)
    follow_parser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet per raw table",
    )
    follow_parser.add_argument(
        "--output",
        required=True,
        help="folder for the job's stored tables and checkpoint",
    )
    follow_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop after catching up",
    )
    follow_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    return parser


def _filter_kwargs(
    func: Callable[..., object], kwargs: Mapping[str, object]
) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The Spark master and resource settings come from spark-submit or Spark's defaults."""
    jobs = get_all_jobs()
    streaming_jobs = {job_cls.name: job_cls for job_cls in LiveJob.__subclasses__()}
    parser = _build_parser(list(jobs), sorted(streaming_jobs))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    if args.command == "list":
        width = max(map(len, jobs))
        for name, job_func in jobs.items():
            print(f"{name:{width}}  {inspect.getdoc(job_func).splitlines()[0]}")
    elif args.command == "run":
        csv_paths = {
            name: path
            for name in ("conversations_csv", "events_csv")
            if (path := getattr(args, name))
        }
        if _filter_kwargs(jobs[args.job], csv_paths) != csv_paths:
            parser.error(f"{args.job} does not read those CSV files")
        _run_batch_job(jobs[args.job], args, csv_paths)
    else:
        _run_streaming_job(streaming_jobs[args.job], args)


def _run_batch_job(
    job_func: Job, args: argparse.Namespace, csv_paths: Mapping[str, str]
) -> None:
    spark = build_session()
    job_kwargs = _filter_kwargs(
        job_func, {"output_dir": args.output, "targets": args.targets}
    )
    result_df = job_func(spark, args.data, **job_kwargs, **csv_paths)
    if args.output:
        result_df = Warehouse(spark, args.output).replace(
            f"results/{args.job}", result_df
        )
    (
        result_df.orderBy("position") if "position" in result_df.columns else result_df
    ).show(args.show, truncate=40)


def _run_streaming_job(job_cls: type[LiveJob], args: argparse.Namespace) -> None:
    spark = build_session()
    streaming_job = job_cls(
        HelpDesk(spark, args.data), Warehouse(spark, args.output), args.targets
    )
    streaming_job.start(
        streaming_job.read_feeds(args.landing), args.every
    ).awaitTermination()
    streaming_job.result().show(args.show, truncate=40)
