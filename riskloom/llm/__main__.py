"""Run a corpus job from the command line: ``python -m riskloom.llm JOB ...``."""

from collections.abc import Sequence

from riskloom.cli import build_job_parser, run_job
from riskloom.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and display its output."""
    parser, _ = build_job_parser(
        "riskloom.llm", "Preparing a text corpus for language-model training.", JOBS
    )
    arguments = vars(parser.parse_args(argv))
    run_job(JOBS[arguments.pop("job")], arguments)


if __name__ == "__main__":
    main()
