"""Analytical reports built on the star schemas. ``source`` is a persisted warehouse or a directory of raw extracts."""
