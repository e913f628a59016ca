"""Loads that follow landing files as they arrive, with Structured Streaming.

Each landing file is read as one micro-batch, oldest first. Every batch's
writes are keyed by the batch or by the landing file, so a batch replayed
after a failure rewrites the same partitions and adds nothing twice; the
streaming checkpoint makes stops and restarts resume where they left off.
"""
