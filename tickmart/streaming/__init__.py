"""Structured Streaming versions of the jobs.

No stream uses a watermark, because late rows must never be dropped. Rows are deduplicated against
the stored tables rather than in streaming state, which would grow unbounded. Every batch handler is
idempotent, so a stream restarted on the same lake resumes exactly where it left off.
"""
