"""Structured Streaming jobs that update tables from the order feed and the prediction log.

Messages may be redelivered or arrive days late, and each must be processed exactly once, so the
jobs set no watermark. Each job stores its checkpoint alongside its tables and resumes from it.
"""
