"""lakegate: data-lake intake and data quality on Spark.

Triage incoming file deliveries as a manifest table, track each file's status
in an append-only ledger, promote files once they have settled, check JSON
records against declarative rules, write good rows to cataloged Parquet and bad
rows to a quarantine with their reasons, and report on the result, in batch or
incrementally with Structured Streaming.
"""
