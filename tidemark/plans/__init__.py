"""Named end-to-end jobs over the project's tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
files, plus its own parameters, and returns a DataFrame.  Jobs that write
intermediate or output data take that location from the shared checkpoint
folder of the session (``spark.checkpoint.dir``) unless given one.
"""
