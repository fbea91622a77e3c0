"""Jobs over the stored tables, one function per report or feed.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; parameters are keyword
arguments with the defaults a deployment uses.
"""
