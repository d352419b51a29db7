"""Subscriber features from telecom call detail records, as Spark jobs.

``plans`` holds the jobs (profiles, feature tables, delivery audits, accounts, churn),
``operators`` the reusable DataFrame operators they are built from (grouped
summaries, skew-aware joins, pivots, top-k, change-feed replay), ``functions`` column
expressions, ``sources`` readers and writers of the export formats, and ``streaming``
the Structured Streaming jobs.
"""
