"""Entry point for ``python -m bunkhouse`` and ``spark-submit``."""

from bunkhouse.cli import main

if __name__ == "__main__":
    main()
