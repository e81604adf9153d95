"""Daily full-time equivalents (FTE) from weekly child-care schedules, on Apache Spark."""

__version__ = "0.1.0"
