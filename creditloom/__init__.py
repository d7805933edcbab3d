"""Credit-risk feature engineering, profiling and scoring on PySpark."""

__version__ = "0.1.0"
