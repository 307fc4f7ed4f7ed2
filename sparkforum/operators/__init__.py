"""DataFrame operators. Each is a plain function that returns a lazy
DataFrame, so they compose with ``DataFrame.transform`` and leave physical
planning (partial aggregation, join strategy, pushdown) to Spark."""
