"""CLI entry point."""

from renewcast.cli import main

if __name__ == "__main__":
    main()
