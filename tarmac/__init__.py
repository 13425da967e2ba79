"""tarmac: a Spark-native pipeline for airline on-time performance data.

Monthly archives of reported flights are validated and landed in a lake,
appended to a raw flights table, cleaned and deduplicated into staged
flights, enriched with carrier and airport dimensions and rolled up into
three monthly marts (carrier performance, origin-airport delays and delay
causes).  Data-quality checks and the tables behind the dashboard are
ordinary DataFrame functions over those relations.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
