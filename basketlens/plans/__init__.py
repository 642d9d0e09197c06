"""Whole jobs and one query function per report.

Every query function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.  Equivalent SQL constants beside
them state the same results in plain SQL over the same tables, for testing.
"""
