"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A query passes the directory's tables to operators and jobs. Queries that write output use a new
scratch directory and return the data read back from it. Where a query has a SQL equivalent, it is
stored alongside as ``<name>.sql``; see `reeltrail.plans.catalog`.
"""
