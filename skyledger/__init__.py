"""Load, validate and analyse daily climate-station observations with PySpark."""

__version__ = "0.1.0"
