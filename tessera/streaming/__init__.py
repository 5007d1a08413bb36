"""Incremental versions of the jobs with Structured Streaming.

Every query keeps its progress and state in a checkpoint folder, so a stopped query restarts
where it left off without losing or repeating input. Aggregations run in update mode and write
one folder of changed rows per micro-batch (``tessera.streaming.sinks``); replaying a batch
after a failure rewrites the same folder. Row-by-row routes (quarantine, flags) use the file
sink, whose commit log makes each batch's files visible exactly once.
"""
