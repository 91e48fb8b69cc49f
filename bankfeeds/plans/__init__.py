"""Named jobs.  Each public job is a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet files named
``<table>.parquet``.  Jobs that write files put them under the session's
shared folder (see ``bankfeeds.runtime``).
"""
