"""eventlens: regression analysis of dated tables on Apache Spark.

The package turns raw market ticks, regional macro releases, regional case
reports and uploaded spreadsheet workbooks into monthly and daily panels, and
fits least-squares models over them with classical or heteroskedasticity
robust (HC3) inference. Every row-level step is a Spark DataFrame job; only
per-group moment matrices (a few dozen numbers per fitted model) are handled
with NumPy inside Spark tasks.

Layout:

* ``sources``    -- reading the input tables and workbook files.
* ``functions``  -- column expressions (event windows, log counts, names) and
                    the small distribution helpers used for p-values.
* ``operators``  -- reusable relational building blocks: exact ordered splits,
                    grouped least squares, residual diagnostics, rolling fits, and
                    moments that several models share.
* ``plans``      -- the named jobs (tick cleaning, panels, model runs).
* ``streaming``  -- Structured Streaming versions of the merge jobs.
"""

__all__ = ["session"]
