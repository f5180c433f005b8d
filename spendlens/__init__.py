"""spendlens: marketing attribution, budget and listing reports on Spark.

Raw ad spend, web events, CRM webhooks, client-board snapshots and business
listing metrics go in; daily attribution reports, budget trackers, rolling
KPIs, incremental loads, upserts and outbound update tables come out.  Every
job is a DataFrame plan; see ``spendlens.jobs`` for the runnable entries.
"""

__version__ = "0.1.0"
