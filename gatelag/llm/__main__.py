"""CLI entry point for the corpus jobs: ``python -m gatelag.llm JOB DATA_DIR [options]``."""

import sys
from collections.abc import Sequence

from gatelag import cli
from gatelag.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    return cli.main(argv, [jobs], "Preparing a text corpus for training, on Spark.")


if __name__ == "__main__":
    sys.exit(main())
