"""Scoring and forecasting models. Models that take a ``cut_off`` train only on sales before that date."""
