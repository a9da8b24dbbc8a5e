"""Structured Streaming jobs over folders of arriving files.

Each job reads a folder with the file source (a file is never split across
micro-batches), writes every micro-batch with ``foreachBatch`` to a folder named by
the batch id (a batch replayed after a restart writes a new attempt, and readers take one), and
keeps its progress in a checkpoint folder. ``run(..., once=True)`` processes what
is available and stops, which is how scheduled refreshes and tests drive them.
"""
