"""quarterline: panel (company x quarter) analytics for equity fundamentals on Spark.

The library turns stored financial-statement pages, a statements table, raw
price prints and benchmark bars into a quarterly panel, derives growth,
valuation and trend features, trains and evaluates outperformance
classifiers with MLlib, and simulates savings portfolios of the picks against
the benchmark.  Every step is a DataFrame -> DataFrame function with explicit
entity and time columns, so Catalyst plans the whole chain lazily.

Subpackages
-----------
functions  column expressions (safe division, calendar keys, text cleaning)
sources    declared schemas, readers and sinks
operators  reusable DataFrame operators (prices, fundamentals, features, ...)
plans      end-to-end jobs taking ``(spark, data_dir)``
streaming  Structured Streaming jobs over the price feed and statement pages
"""

__version__ = "0.1.0"
