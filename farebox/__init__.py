"""farebox: trip-duration analytics on Spark.

Cleans raw taxi trip records into a silver table, profiles them, reports on
durations and fares, trains and compares trip-duration regressors, and scores
trip requests in batches or as a stream while logging every prediction.
Everything is expressed with the DataFrame API, Spark ML and Structured
Streaming so that Catalyst plans the work and executors run it.
"""

__version__ = "0.1.0"
