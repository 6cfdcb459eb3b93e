"""Entry point for ``python -m tripforge`` and ``spark-submit``."""

from tripforge.cli import main

if __name__ == "__main__":
    main()
