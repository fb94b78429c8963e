"""Bronze, silver and gold tables of film data on Spark, with data quality checks and analytics."""

__version__ = "0.1.0"
