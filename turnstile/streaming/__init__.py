"""Structured Streaming versions of the landing and staging jobs.

Each stream reads its raw table as files arrive, keeps its progress and state
in a checkpoint folder, and writes through ``foreachBatch`` so that a replayed
micro-batch (after a stop or a lost executor) rewrites the same output
instead of adding to it.
"""
