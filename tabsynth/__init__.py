"""tabsynth: rebalance a wide table by adding synthetic rows, as Spark jobs.

The library profiles and cleans a grouped table, encodes and splits it, fits
generators with distributed aggregates, samples rows for under-represented
groups, gives them unique names, and scores how faithful the new rows are.
Every operator takes and returns Spark DataFrames; only results whose size
does not grow with the data (a correlation matrix, a few centroids) are
brought to the Spark driver.
"""

__version__ = "0.1.0"
