"""Entry point for ``python -m fieldreach`` and for ``spark-submit``."""

from fieldreach.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
