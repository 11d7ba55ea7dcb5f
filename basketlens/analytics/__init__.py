"""Reports on coupon impact and campaign performance.

Each report takes a SparkSession and a ``source`` and returns a DataFrame. Duplicate transaction
lines are counted, duplicate dimension rows never inflate sales, and strings use binary collation.
"""
