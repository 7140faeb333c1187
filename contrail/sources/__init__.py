"""Sources and sinks: topics, review files, lookup tables, document store, keyed tables."""
