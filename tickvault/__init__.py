"""tickvault: a Spark-native warehouse for market-data feeds.

Raw JSON feeds (company profiles, quotes, price changes, share float, dividends,
earnings, splits and three financial statements) land as envelope rows.  The
package types them into staging views, assigns stable company ids, builds a
star schema (two dimensions, seven facts), keeps it current in batch or with
Structured Streaming, and guards it with data-quality checks.

Every transform is a function from DataFrames to a DataFrame; storage paths and
the clock are passed in, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
