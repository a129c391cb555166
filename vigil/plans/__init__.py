"""Jobs: each composes operators over the landed tables of one data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Batch jobs
are lazy plans; streaming jobs run their query to the end of the available
input, write to a folder below the checkpoint root and return what they wrote.
"""
