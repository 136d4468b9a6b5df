"""Structured Streaming jobs: posts and dump lines arriving over time.

Every job reads a stream, keeps its progress in a checkpoint folder, and
writes each micro-batch through ``foreachBatch`` into a batch-numbered
folder that is written at most once, so a restart from the checkpoint
replays an unfinished batch without duplicating a finished one.  Results are
read back with the matching ``read_*`` function, which folds the batch
folders into the current table.
"""
