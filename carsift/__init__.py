"""Parse stored car-catalogue pages into typed records and rank them by buyer preferences, using Spark."""

__version__ = "0.1.0"
