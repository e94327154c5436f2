"""Entry point for ``python -m newsloom.llm`` and ``spark-submit``."""

from newsloom.llm.cli import main

if __name__ == "__main__":
    main()
