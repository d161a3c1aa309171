"""Jobs and queries over a folder of source tables, the lake layout, and SQL checks."""
