"""Column expressions: paths, output names, segment bounds, hashes and dates."""
