"""Structured Streaming jobs that keep tables up to date as feed data arrives.

Revisions can arrive years after the original observation and messages can be redelivered at any
time, so no job uses a watermark. State therefore grows with the number of keys and should be kept
on disk: run these jobs with the RocksDB state store, as configured by ``session.build_session``.
"""
