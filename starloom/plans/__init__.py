"""Pure table builders: DataFrames in, DataFrame out, no I/O."""
