"""Column-parameterised DataFrame operators: dedup, history windows, field comparisons,
time-series lookups, reshaping, profiling, quality checks, sampling, metrics and betting."""
