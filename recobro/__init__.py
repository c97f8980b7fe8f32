"""recobro: a Spark-native medallion pipeline for debt-collection analytics.

Raw extracts of customers, debts, payments, collection contacts, products and
promises to pay are cleaned into typed Silver tables, summarised into Gold KPI
tables and published as catalog tables for BI tools.  Around that core sit
quality audits, collection reports, attribution and allocation jobs, streaming
ingestion and a few models, all written as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
