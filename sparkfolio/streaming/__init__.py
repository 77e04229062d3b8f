"""Structured Streaming forms of the jobs that react to arriving rows.

Each job has ``start_*`` (build and start the query on a given stream, with an output folder and
a checkpoint folder), ``read_*`` (the current result table) and ``*_job(spark, folder)`` (run over
the tables of a folder until every present row is processed, then return the result). Progress
lives in the checkpoint folder, so stopping and restarting a query neither loses nor repeats a
row.
"""
