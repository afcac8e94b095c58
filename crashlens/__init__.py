"""Profile, clean, cross-tabulate and model road collision records on Apache Spark."""

__version__ = "0.1.0"
