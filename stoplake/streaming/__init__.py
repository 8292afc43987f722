"""Structured Streaming jobs that incrementally update stored results.

Data can arrive years late, so none of these jobs sets a watermark. Each resumes from its checkpoint directory and
writes idempotently, so reprocessing a micro-batch does not change the result.
"""
