"""Corpus CLI entry point for `python -m tallyhouse.llm`."""

from tallyhouse.llm.cli import main

raise SystemExit(main())
