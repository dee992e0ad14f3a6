"""Batch jobs that write output: loads, merges, audits, the risk refresh and SQL views."""
