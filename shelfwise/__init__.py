"""shelfwise: ratings analytics, recommendations and catalog search for a book shop, on Spark.

Every operator is a plain function from DataFrames to a DataFrame. Jobs in
``shelfwise.plans`` read the stored tables from a folder and compose the operators;
``shelfwise.streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
