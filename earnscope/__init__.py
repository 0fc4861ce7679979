"""Clean, impute and model income surveys on Apache Spark."""

__version__ = "0.1.0"
