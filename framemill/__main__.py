"""Entry point for `python -m framemill`."""

from framemill.cli import main

if __name__ == "__main__":
    main()
