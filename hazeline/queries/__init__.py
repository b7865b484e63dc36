"""Built-in queries. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Queries that write data use shared scratch storage, which lasts for the lifetime of the application.
To persist the output, call the underlying job with your own output paths.
"""
