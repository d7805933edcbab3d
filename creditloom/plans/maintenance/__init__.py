"""Jobs that ingest files and incrementally update stored tables."""
