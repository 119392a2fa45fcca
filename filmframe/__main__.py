"""Entry point for ``python -m filmframe``."""

from filmframe.cli import main

main()
