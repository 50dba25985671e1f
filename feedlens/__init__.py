"""feedlens: news-feed sentiment analytics on Spark DataFrames.

Feed documents, queue messages and landing files become deduplicated articles, a star schema
with source and date dimensions, lexicon and classifier sentiment scores, and daily and
per-source sentiment reports, with incremental writes, data-quality audits and streaming jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
