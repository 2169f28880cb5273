"""Named jobs: each wires tables from a folder into operators and returns a DataFrame.

A job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
(``topic_archive``, ``txn_history``, ``offset_commits``, ``product_catalog``,
``disputes``), and returns a lazy DataFrame.  Streaming jobs run their query
to completion over the archive and return the sink read back as a table.
"""
