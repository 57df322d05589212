"""Text corpus preparation on Spark: deduplication, scoring, cleaning, tokens and search."""
