"""shopfloor: production-log analytics on Spark.

Derives per-cycle defect rates and efficiency scores from a production log,
reports KPIs by machine, shift, operator and day, flags cycles that breach
thresholds, searches the log, and loads delivered CSV lines in batch or as a
stream. Importing the package starts no Spark session and touches no file.
"""

__version__ = "0.1.0"
