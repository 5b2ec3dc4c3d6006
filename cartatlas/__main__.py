"""Entry point for ``python -m cartatlas`` and for spark-submit."""

from cartatlas.cli import main

if __name__ == "__main__":
    main()
