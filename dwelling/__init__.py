"""dwelling: residential-listing analytics and valuation on Apache Spark.

The library turns scraped listing snapshots into a warehouse, answers market
questions over it, trains and applies price models, and monitors valuations and
A/B experiments. Every job is a function of Spark DataFrames; nothing is pulled
through the Spark driver except small results and model parameters.
"""

__version__ = "0.1.0"
