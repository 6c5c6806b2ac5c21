"""Readers for the raw inputs, and the parsers that turn them into typed rows."""
