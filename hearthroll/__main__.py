"""Entry point for ``python -m hearthroll`` and ``spark-submit``."""

from hearthroll.cli import main

main()
