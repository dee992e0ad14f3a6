"""Entry point for ``python -m cyclespark`` and ``spark-submit``."""

from cyclespark.cli import main

if __name__ == "__main__":
    main()
