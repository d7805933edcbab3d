"""Data profiling jobs: table shapes, distributions, data quality audits and approximate statistics."""
