"""CLI entry point: ``python -m rollcall`` or ``spark-submit rollcall/__main__.py``."""

from rollcall.cli import main

main()
