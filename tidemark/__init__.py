"""tidemark: market-data ingestion, marts and data-quality checks as Spark DataFrame jobs.

The package turns landed vendor price bars and raw macroeconomic API responses into
keyed raw tables (through order-aware upserts), stages them, and derives daily
returns, rolling volatility, rolling pairwise correlations, as-of macro overlays and
price-move alerts, with declarative data-quality suites at each layer.

Every operator is a function from DataFrames to DataFrames built on Spark's own
primitives, so Catalyst plans the work and the same code serves five instruments or
hundreds of thousands.
"""

__version__ = "0.1.0"
