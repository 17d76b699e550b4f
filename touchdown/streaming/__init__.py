"""Structured Streaming jobs that keep per-flight state from the update feeds.

State lives in Spark's state store (checkpointed in the shared folder), so
a stopped query resumes where it left off.  Results go to an idempotent
sink: each micro-batch writes its updated keys under its own epoch folder
(a replayed epoch, already written, is skipped), and the current state of
a key is its row in the highest epoch.
"""
