"""Entry point for ``python -m basketlens`` and for ``spark-submit``."""

from basketlens.cli import main

if __name__ == "__main__":
    main()
