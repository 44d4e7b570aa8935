"""Entry point for ``python -m askmill`` and for ``spark-submit``."""

from askmill.cli import main

if __name__ == "__main__":
    main()
