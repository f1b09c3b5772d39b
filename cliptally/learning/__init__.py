"""Trend, forecasting, scoring and clustering models trained on the marts."""
