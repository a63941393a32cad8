"""Structured Streaming jobs over the delivery log and the usage log.

Each job reads its source as a file stream, keeps Spark's checkpoint for
exactly-once progress, and writes each micro-batch's output under a folder
named by the batch id. A batch that is replayed after a failure overwrites its
own output instead of appending twice, so results do not depend on batch
boundaries or restarts.
"""
