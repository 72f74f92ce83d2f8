"""Run the CLI with ``python -m brewflow``, or pass this file to ``spark-submit``."""

from brewflow.cli import main

if __name__ == "__main__":
    main()
