"""Reusable DataFrame transformations and the analyses built on them.

To avoid data skew, fact rows are only shuffled by series, ticker or a finer-grained key. A series
has at most one row per day, so its size is bounded by the calendar, whereas one economy may hold
a third of all series. Economy-level data (calendar, episodes and labels) is first replicated to
each series with ``joins.salted_join``.
"""
