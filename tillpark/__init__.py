"""Point-of-sale analytics on Spark.

Ingests ERP exports of tickets and item lines (workbooks, CSV or Parquet),
validates and enriches them, builds the product and daily summaries with a
menu-engineering class, keeps raw, staging and processed layers, and answers
the revenue reports, all as DataFrame jobs.
"""
