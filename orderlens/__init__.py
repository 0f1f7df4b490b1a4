"""Order-fulfilment bottleneck analytics on Spark.

From a table of order lines: per-category lateness, cancellation, fraud,
lead-time and lost-revenue measures, monthly trends, the status mix, threshold
flags, and a shipping action per category from a reproducible Q-learning
policy learned in parallel across categories. Every result is a DataFrame.
"""

__version__ = "0.1.0"
