"""Churn and upgrade prediction models, trained only on data available as of a cutoff."""
