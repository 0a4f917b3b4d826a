"""Read inputs and write results on any file system accessible to Spark."""
