"""tidemart: marketplace analytics as Spark DataFrame jobs.

Clickstream marts, revenue attribution, experiment statistics, price
segmentation, change capture for a support-ticket feed, idempotent
loading of country-by-day slices, log and payload flattening and data
quality checks. Every job is a plan of DataFrame operations over tables
keyed by ``country_id``; nothing is collected to the driver.

Layout:

- ``sources``: table readers and the idempotent writers (slice replace,
  upsert, incremental loads, retention).
- ``functions``: ``Column`` helpers (day numbers, flag bits, text
  cleaning, query strings, statistics tails).
- ``operators``: reusable DataFrame operators (as-of matching, currency
  conversion, weighted quantiles, rollups, episodes).
- ``plans``: the jobs, one function per report or load, each taking
  ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the change-feed and
  daily-count jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
