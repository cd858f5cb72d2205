"""CLI entry point for ``python -m priceloupe`` and spark-submit."""

from priceloupe.cli import main

if __name__ == "__main__":
    main()
