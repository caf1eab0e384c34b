"""Jobs that chain sources and operators, and the per-query entry points."""
