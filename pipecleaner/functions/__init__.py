"""Column-level functions: text scrub steps, line shape, formatting."""
