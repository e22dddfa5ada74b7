"""End-to-end batch jobs over a folder of tables.

Every job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write
put their output below the session's checkpoint folder and return what
they wrote, read back.
"""
