"""Reusable distributed operators: global ranks and tiles, exact quantiles,
top-k, profiling and distribution tables."""
