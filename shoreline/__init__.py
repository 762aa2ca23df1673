"""Bathing-water monitoring analytics on Spark.

Landed feed data (site profiles, sample results, raw JSON responses) is loaded
into versioned and cursor-appended raw tables, modelled as a site dimension and
a sample fact, and summarised into season bounds, weekly risk marts, headline
figures, map data and data-quality reports.  Every step is a function from
DataFrames to DataFrames; I/O happens only at the edges (``shoreline.sources``
and ``shoreline.plans.jobs``).
"""

__all__ = ["session"]
