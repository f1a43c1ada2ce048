"""quotelake: a Spark-native pipeline and analytics library for stock-market quotes.

Raw provider rows and quote messages are normalised, validated and deduplicated, loaded
incrementally through bronze and silver tables into one-minute OHLCV bars, and served as
market boards, breadth, movers, series and data-quality reports.  Every operator is a
function from DataFrames to DataFrames built on Spark's public API; `quotelake.plans.jobs`
binds them to table folders.
"""

from quotelake.session import configure, scratch_root

__all__ = ["configure", "scratch_root"]
