"""Entry point for `python -m staymill` and spark-submit."""

from staymill.cli import main

if __name__ == "__main__":
    main()
