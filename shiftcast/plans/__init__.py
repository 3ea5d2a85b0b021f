"""Runnable jobs: each takes a session and the folder of delivered tables and returns a DataFrame.

Jobs read the raw tables, apply the operators and, where the job publishes a table, write it
under the shared work folder (``spark.checkpoint.dir``). ``as_of`` is the run time; its default
is the run time of the delivered data set.
"""
