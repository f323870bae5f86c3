"""Streaming versions of the batch jobs that process new files incrementally.

No stream uses an event-time watermark, so late rows are never dropped. Each stream produces the
same result as its batch counterpart regardless of arrival order or micro-batch size. Checkpoints
are stored in ``_checkpoint`` alongside the output, so a restarted stream resumes where it stopped.
"""
