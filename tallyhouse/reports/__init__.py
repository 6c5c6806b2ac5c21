"""Report transformations on DataFrames and parameters. None depends on the current time."""
