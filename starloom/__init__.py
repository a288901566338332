"""starloom: build and maintain a film-rental star schema on Spark.

Reads the operational tables of a film-rental business (rentals, payments,
copies, films, customers, staff, stores), builds two rental fact tables and
customer, film, store and date dimensions with DataFrame operations, and
writes them as Parquet: in full, for a date range, by month, incrementally
from high-water marks, or continuously from streams.
"""

__version__ = "0.1.0"
