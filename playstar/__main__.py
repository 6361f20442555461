"""Entry point for ``python -m playstar`` and for ``spark-submit``."""

from playstar.cli import main

if __name__ == "__main__":
    main()
