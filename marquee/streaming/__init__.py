"""Streaming jobs that incrementally update a table as files arrive in a raw table's folder.

Late data is never dropped, so there are no watermarks, and results are independent of arrival order and batching.
A job restarted with the same `output_dir` resumes from its checkpoint there.
"""
