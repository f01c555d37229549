"""Forecasting and clustering models trained on ride events."""
