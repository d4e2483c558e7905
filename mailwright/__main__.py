"""Entry point for ``python -m mailwright`` and for spark-submit."""

from mailwright.cli import main

if __name__ == "__main__":
    main()
