"""kpiloom: turn the tables found in report documents into one tidy KPI fact table.

The library is a set of Spark DataFrame jobs. A manifest names report pages,
table detectors deliver raw grids, and the jobs recover headers, read numbers
and units written in mixed conventions, unpivot every table into facts with
their lineage, and produce quality reports. Every job takes and returns
DataFrames, so it runs unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
