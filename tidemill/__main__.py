"""CLI entry point: ``python -m tidemill COMMAND ...``."""

from tidemill.cli import main

if __name__ == "__main__":
    main()
