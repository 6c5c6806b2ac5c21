"""Render, chunk, index, search and summarise meeting transcripts."""
