"""Command-line interface: parses arguments, delegates to the jobs and reports results."""

import logging
from collections.abc import Sequence

from daysweep.cli.arguments import build_parser
from daysweep.errors import InvalidArgument, PurgeStopped, RetentionError
from daysweep.session import build_session

# Distinct exit codes let a scheduler decide whether to retry.
DONE, FAILED, REFUSED, STOPPED = 0, 1, 2, 3

logger = logging.getLogger("daysweep")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except InvalidArgument as error:
        logger.error("refused: %s", error)
        return REFUSED
    except PurgeStopped as error:
        logger.warning("%s; run the same command again to finish", error)
        return STOPPED
    except RetentionError as error:
        logger.error("failed: %s", error)
        return FAILED
    return DONE
