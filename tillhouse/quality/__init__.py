"""Data quality: pre-publish checks, reconciliations, profiling and audits."""
