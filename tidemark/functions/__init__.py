"""Column-level building blocks: value parsing, epochs, period labels, tags,
time ranges, buckets and the aggregator registry."""
