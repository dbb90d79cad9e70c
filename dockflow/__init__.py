"""dockflow: bike-share station feeds as Spark DataFrame jobs.

The package turns a log of JSON station snapshots into readings, hourly
station activity, a star-schema warehouse with integrity checks, live
availability tables kept current by Structured Streaming, and the analytics
built on them.  Every operator is a ``DataFrame -> DataFrame`` function;
I/O sits at the edges in :mod:`dockflow.sources`, and the end-to-end jobs
that read a folder of tables live in :mod:`dockflow.plans`.
"""

__all__ = ["schemas", "session"]
