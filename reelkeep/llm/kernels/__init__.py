"""Array kernels that operate on bounded batches of data within a single Spark task."""
