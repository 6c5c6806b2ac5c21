"""CLI entry point for `python -m tallyhouse`."""

from tallyhouse.cli import main

raise SystemExit(main())
