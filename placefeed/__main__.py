"""CLI entry point. Run with `python -m placefeed`, or pass this file to `spark-submit`."""

from placefeed.cli import main

if __name__ == "__main__":
    main()
