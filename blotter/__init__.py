"""Spark jobs for complaint records: validation, profiling, reports, relations
to outside series, storage and streaming. See the README for an overview."""
