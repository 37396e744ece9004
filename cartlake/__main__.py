"""Entry point for ``python -m cartlake``."""

from cartlake.cli import main

main()
