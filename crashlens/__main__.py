"""Entry point for ``python -m crashlens`` and for ``spark-submit``."""

from crashlens.cli import main

if __name__ == "__main__":
    main()
