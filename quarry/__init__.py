"""quarry: Spark jobs for call records, staff and lottery reports, text statistics and warehouse I/O.

Every job is a function from DataFrames (or a session and a folder of tables) to a DataFrame, so the
work runs where Spark puts it: scans, joins, aggregations and writes are planned by Catalyst and run on
the executors. Nothing here pulls a table through the driver.
"""

__version__ = "0.1.0"
