"""Labels, walk-forward folds, logistic risk models and their evaluation.

The workload is a large number of small models, each with at most twelve rows per calendar year.
Spark aligns, labels, splits, scores and ranks the data, and collects each history into one row.
Only the numerical core of a fit (``solvers``) runs in Python, on Arrow batches of many histories.
"""
