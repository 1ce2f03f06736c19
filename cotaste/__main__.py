"""Entry point for ``python -m cotaste`` and ``spark-submit``."""

from cotaste.cli import main

if __name__ == "__main__":
    main()
