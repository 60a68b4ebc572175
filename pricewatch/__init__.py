"""pricewatch: price histories from marketplace listings and typed daily market bars, on Spark.

The library is a set of DataFrame-to-DataFrame functions plus a few guarded table loaders.
Every function handles all watched searches and all days in one Spark plan; nothing loops
over searches or dates on the driver.

Subpackages
-----------
sources     declared-schema readers for the landed tables and landed JSON bodies
functions   column expressions and reusable aggregations (exact percentiles, exact means)
operators   the cleaning chain, summaries, profiles, table contracts and history analytics
plans       the daily run: guarded loads, restarts and backfills
streaming   the same jobs over a stream of landed rows
"""

__version__ = "0.1.0"
