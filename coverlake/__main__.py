"""CLI entry point: ``python -m coverlake`` or ``spark-submit coverlake/__main__.py``."""

from coverlake.cli import main

if __name__ == "__main__":
    main()
