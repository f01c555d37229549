"""CLI entry point: run `python -m kerbline`, or pass this file to `spark-submit`."""

from kerbline.cli import main

if __name__ == "__main__":
    main()
