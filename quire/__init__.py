"""quire: Spark jobs for a subscription book-publishing service.

The package computes usage quotas and plan entitlements, replays payment-provider
webhook deliveries into account state (in batch and with Structured Streaming),
audits row-level access and table integrity, and turns a corpus of marked-up
manuscripts into blocks, contents, chapters, spans, tables and style reports.

Layout:

* ``quire.sources``   typed scans of the service tables with declared schemas.
* ``quire.functions`` reusable column expressions (caps, signatures, JSON, markup).
* ``quire.operators`` DataFrame-to-DataFrame operators, one module per area.
* ``quire.plans``     whole jobs taking ``(spark, data_dir)``: they read the tables,
                      run the operators and write their outputs.
* ``quire.streaming`` Structured Streaming versions of the billing and usage jobs.
"""

__all__ = ["session"]
