"""clickforge: build, shape and deliver mobile clickstream data with Spark.

The package expands any table of users into sessions and navigation events
with reproducible app, device, screen, timing and content attributes, nests
them into a JSON event envelope, and sends a table or a stream of events to
an HTTP collector at a controlled rate with one queryable receipt per row.
It also holds the batch and streaming jobs that check and summarise the
stored events, outbox and receipts.

Layout:

* ``functions``  column expressions: keyed draws, domains, JSON helpers
* ``sources``    user sources, table readers, JSON Lines export
* ``operators``  expansion, attributes, envelope, delivery
* ``plans``      jobs over the stored tables (one function per job)
* ``streaming``  Structured Streaming jobs
"""

from clickforge.config import GenConfig, LARGE, SMALL

__all__ = ["GenConfig", "LARGE", "SMALL"]
