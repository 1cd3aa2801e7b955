"""Shipment analytics on Spark.

Raw tab-separated shipment lines become a typed table, a partitioned ORC
warehouse, count marts and search-style histograms, all expressed with the
DataFrame API so that Catalyst plans the work and executors run it.
"""

__version__ = "0.1.0"
