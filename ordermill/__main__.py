"""CLI entry point for `python -m ordermill` and `spark-submit`."""

from ordermill.cli import main

if __name__ == "__main__":
    main()
