"""Forecasts, risk scores and segments."""
