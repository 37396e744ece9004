"""Streaming jobs. Each resumes from its checkpoint and handles replayed batches idempotently.

No job sets a watermark: rows may arrive arbitrarily late, and late data is never dropped.
"""
