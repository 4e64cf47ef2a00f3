"""orderkpi: order and stock analytics on Spark.

Raw order lines and stock snapshots land as CSV text. This package types and
cleans them, removes repeated copies deterministically, derives revenue,
delivery and calendar columns, and publishes KPI tables and reports. Every job
is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters into the
scan and chooses join strategies at run time.

Layout:
  functions/  column expressions (rounding, missing tokens, numbers, status)
  sources/    declared schemas, table and CSV readers, writers
  operators/  reusable DataFrame -> DataFrame steps (cleaning, dedupe, quality)
  plans/      reports and batch jobs, each with a (spark, data_dir) runner
  streaming/  Structured Streaming versions of the cleaning and alert jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
