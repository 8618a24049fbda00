"""Entry point for ``python -m reelwright`` and for spark-submit."""

from reelwright.cli import main

if __name__ == "__main__":
    main()
