"""tidewater: DataFrame and Structured Streaming jobs for keyed message streams,
landed text files and people tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark column
expressions, so one definition serves bounded tables and live streams alike.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
