"""Entry point for ``python -m forgelens`` and ``spark-submit``."""

from forgelens.cli import main

if __name__ == "__main__":
    main()
