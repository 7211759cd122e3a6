"""Structured Streaming jobs: the capture, intake, enrichment, totals and sink services.

Each job reads a stream, runs the batch operators on every micro-batch inside
`foreachBatch`, and writes its outputs once per batch id, so a retried or replayed batch
adds nothing. Checkpoints keep offsets and state; a stopped job resumes where it left off.
"""
