"""claimlens: profiling, cleaning and summarising insurance-claim tables on Spark.

The library is organised as:

- ``claimlens.functions``: column expressions (bands, labels, shares, hashes, bins).
- ``claimlens.operators``: DataFrame-in, DataFrame-out building blocks.
- ``claimlens.sources``: landed CSV extracts and CSV files.
- ``claimlens.plans``: jobs of ``(spark, data_dir)`` over the input tables.
- ``claimlens.streaming``: incremental versions of the report's aggregates.
"""

__version__ = "0.1.0"
