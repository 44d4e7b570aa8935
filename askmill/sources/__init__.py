"""Read input tables, commit output tables and materialize intermediate results."""
