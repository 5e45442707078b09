"""Entry point for ``python -m partledger`` and for ``spark-submit``."""

from partledger.cli import main

if __name__ == "__main__":
    main()
