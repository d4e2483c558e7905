"""Read source tables, ingest upstream files and persist results."""
