"""Job entry points. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains a :class:`~fundlake.queries.snapshot.Snapshot`. Jobs write only to the
session's scratch directory, so they can be run against real tables without modifying them.
"""
