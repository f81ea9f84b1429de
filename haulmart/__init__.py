"""haulmart: a Spark pipeline for haulage trip records of open-pit mines.

Spreadsheet exports are decoded in parallel into dated raw (bronze) snapshots,
cleaned into silver trips, aggregated into five marts and published into
warehouse tables by keyed upsert. See ``haulmart.jobs`` for runnable jobs.
"""

__version__ = "0.1.0"
