"""ladle: a food-delivery analytics warehouse on Apache Spark.

Raw customer, driver, restaurant, campaign, order and support tables are turned into
type-2 history, dimensions, facts, data marts and team reports with the DataFrame API,
plus data-quality checks, incremental loads and streaming monitors.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
