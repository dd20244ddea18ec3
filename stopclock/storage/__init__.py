"""Storage for metadata files, output tables and intermediate tables on any Spark-supported file system."""
