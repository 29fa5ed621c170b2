"""Command line: ``python -m blotter full-analysis --tables <folder>``."""

import sys

from blotter.plans import submit

COMMANDS = {"full-analysis": submit.main}

if __name__ == "__main__":
    if len(sys.argv) < 2 or sys.argv[1] not in COMMANDS:
        sys.exit(f"usage: python -m blotter {{{'|'.join(COMMANDS)}}} ...")
    COMMANDS[sys.argv[1]](sys.argv[2:])
