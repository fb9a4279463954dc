"""Named jobs over the project tables.

Each job takes ``(spark, data_dir)`` (the folder holding the tables as
``<name>.parquet``) plus keyword parameters and returns a DataFrame. Jobs that
write reports or tables take ``out``, a new folder; without it they write below
the session's shared folder (see ``quarry.session``).
"""
