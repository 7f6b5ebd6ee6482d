"""Command-line interface for corpus jobs: ``python -m slaterank.llm JOB FOLDER [options]``."""

from slaterank.cli import build_parser, main
from slaterank.llm import jobs

if __name__ == "__main__":
    main(
        parser=build_parser(
            "slaterank.llm", "Prepare a text corpus for training.", [jobs]
        )
    )
