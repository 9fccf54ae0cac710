"""Entry point for ``python -m reelmood`` and ``spark-submit``."""

from reelmood.cli import main

if __name__ == "__main__":
    main()
