"""Command-line interface to build a study, run a single job, or print the default settings."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from trackframe.plans.builds import build_study
from trackframe.plans.catalog import JOBS
from trackframe.plans.outputs import DEFAULT_TARGETS, OUTPUTS, RESULT_NAMES
from trackframe.session import build_session
from trackframe.settings import DEFAULTS, Settings, SettingsError
from trackframe.sources.tables import InputError, write_stage

# Job-specific parameters, exposed as options of the run command.
JOB_PARAMETERS = {
    "individuals": {"nargs": "+", "metavar": "ID", "help": "only these individuals"},
    "cohorts": {"nargs": "+", "metavar": "COHORT", "help": "only these cohorts"},
    "start": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the first UTC date",
    },
    "end": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the last UTC date, which is included",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    study_parser = argparse.ArgumentParser(add_help=False)
    study_parser.add_argument("input_dir", help="folder of input tables")
    study_parser.add_argument(
        "output_dir", help="the study's folder; current outputs in it are reused"
    )
    study_parser.add_argument(
        "--settings", help="a JSON, TOML or YAML file that states every setting"
    )

    parser = argparse.ArgumentParser(
        prog="trackframe", description="Analytics for GPS telemetry of tagged animals."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    build_parser = subparsers.add_parser(
        "build", parents=[study_parser], help="bring a study's outputs up to date"
    )
    build_parser.add_argument(
        "--target",
        action="append",
        choices=[*OUTPUTS, "all"],
        help=f"default: {', '.join(DEFAULT_TARGETS)}",
    )
    run_parser = subparsers.add_parser(
        "run",
        parents=[study_parser],
        help="run a job and store its result as reports/<job>",
    )
    run_parser.add_argument(
        "job",
        choices=JOBS,
        metavar="job",
        help="one of those that the jobs command lists",
    )
    for name, options in JOB_PARAMETERS.items():
        run_parser.add_argument(f"--{name}", default=argparse.SUPPRESS, **options)
    subparsers.add_parser("jobs", help="list the jobs")
    subparsers.add_parser("settings", help="print the default settings as a JSON file")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with status 2 and an error message if the settings or inputs are invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "settings":
        print(DEFAULTS.to_json())
    elif args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("trackframe").setLevel(logging.INFO)
        try:
            _run_command(
                args, Settings.from_file(args.settings) if args.settings else DEFAULTS
            )
        except (SettingsError, InputError) as error:
            parser.exit(2, f"trackframe: {error}\n")


def _run_command(args: argparse.Namespace, settings: Settings) -> None:
    spark = build_session()
    if args.command == "build":
        targets = (
            RESULT_NAMES
            if "all" in (args.target or ())
            else args.target or DEFAULT_TARGETS
        )
        result_df = build_study(
            spark, args.input_dir, args.output_dir, settings, targets
        ).inventory(targets)
    else:
        job = JOBS[args.job]
        parameters = {
            name: getattr(args, name) for name in JOB_PARAMETERS if name in args
        }
        if unsupported := sorted(
            parameters.keys() - inspect.signature(job).parameters.keys()
        ):
            raise SettingsError(f"{args.job} takes no --{' or --'.join(unsupported)}")
        report_df = job(
            spark,
            args.input_dir,
            output_dir=args.output_dir,
            settings=settings,
            **parameters,
        )
        result_df = write_stage(report_df, f"{args.output_dir}/reports/{args.job}")
    result_df.show(truncate=40)
