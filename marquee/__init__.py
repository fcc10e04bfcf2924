"""marquee: incremental raw -> Bronze -> Silver tables for a daily film listing, on Spark.

The package is organised by what each module does to a DataFrame:

- ``functions``: Column -> Column expressions (JSON field typing, labels, flags, text forms).
- ``operators``: DataFrame -> DataFrame building blocks (dedup, quantiles, runs, profiles, graphs).
- ``sources``: readers and writers of raw pages, landed documents and tables.
- ``plans``: the jobs and reports composed from the operators, one function per query.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
