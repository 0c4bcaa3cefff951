"""Demand analysis: request volume, geographic distribution, drivers and forecasts."""
