"""Entry point for ``python -m tagpulse`` and ``spark-submit``."""

from tagpulse.cli import main

if __name__ == "__main__":
    main()
