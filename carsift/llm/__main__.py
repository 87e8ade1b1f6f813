"""Entry point for ``python -m carsift.llm``."""

from carsift.llm.cli import main

if __name__ == "__main__":
    main()
