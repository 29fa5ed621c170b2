"""Table-level building blocks: counts, top-k, rates, trends, comparisons, profiles,
ordered positions and revision merging. Each is a function from DataFrames to a
DataFrame whose whole plan runs on the cluster."""
