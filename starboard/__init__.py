"""starboard: product-review analytics as composable Spark DataFrame functions.

The package cleans staged reviews, builds keyed detail tables and monthly
statistics, ranks products and customers, answers the review service's
lookups in bulk, exports nested response documents, merges delivered feed
batches and keeps streaming aggregates up to date.  Every function takes and
returns DataFrames; only the jobs in ``starboard.plans`` trigger actions.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
