"""Entry point for ``python -m ballotmill`` and ``spark-submit``."""

from ballotmill.cli import main

if __name__ == "__main__":
    main()
