"""Entry point for ``python -m molspark`` and ``spark-submit``."""

from molspark.cli import main

if __name__ == "__main__":
    main()
