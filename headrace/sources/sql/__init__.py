"""SQL database sources, read over JDBC in parallel range partitions."""
