"""Tillhouse: a medallion (bronze, silver, gold) warehouse on Spark for a retail chain's in-store and online sales."""

__version__ = "0.2.0"
