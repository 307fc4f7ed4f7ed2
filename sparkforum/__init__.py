"""Forum analytics on Spark.

A library of DataFrame operators and named batch and streaming jobs over
forum data (members, posts, comments, a raw JSON comment feed, an access log,
profile snapshots and post links): grouped statistics, word counts and
inverted indexes, regex filters, sampling and Bloom filters, top-k, distinct
and total-order sorts, the usual join kinds plus bucketed and text-overlap
joins, document nesting, binning, anonymisation, synthetic data, keyed and
month-partitioned stores, and text, JSON and partitioned sources and sinks.

Every operator is a plain function over DataFrames; nothing is collected to
the driver except bounded metadata (a partition count, a filter's size).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
