"""Transform monthly deliveries of taxi trip records into validated reporting tables with Spark."""

__version__ = "0.1.0"
