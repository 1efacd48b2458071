"""Models trained on the tables using Spark ML and distributed aggregation."""
