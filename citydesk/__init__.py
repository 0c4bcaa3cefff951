"""Analytics for a city's service desk on Apache Spark: demand, time to resolution and prioritization."""

__version__ = "0.1.0"
