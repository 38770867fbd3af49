"""Jobs with explicit input and output locations, and named queries over a folder of tables."""
