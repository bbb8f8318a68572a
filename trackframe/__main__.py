"""Entry point for ``python -m trackframe`` and for ``spark-submit``."""

from trackframe.cli import main

main()
