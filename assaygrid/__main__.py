"""CLI entry point for ``python -m assaygrid`` and ``spark-submit``."""

from assaygrid.cli import main

if __name__ == "__main__":
    main()
