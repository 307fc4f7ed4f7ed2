"""Sources and sinks: Parquet tables, text / JSON / key-value files, the raw
JSON comment feed, and the keyed and month-partitioned stores."""
