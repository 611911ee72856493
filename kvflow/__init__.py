"""kvflow: key/value record streams and tables on Spark.

Copy records between topics and folders, transform their values, draw
repeatable percentage samples, roll samples into files of a fixed record
count, and report on the health of the landed message log. The same
DataFrame functions serve batch backfills and checkpointed Structured
Streaming jobs.
"""

__version__ = "0.1.0"
