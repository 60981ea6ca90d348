"""Streaming jobs that incrementally update stored tables from incoming incidents, exports and readings.

Readings can arrive years late and must not be dropped, so no watermarks are used. State that grows with the archive
is kept in stored tables rather than executor state stores. Each job takes a streaming DataFrame and an output folder
for its tables and checkpoint. Restarting a job with the same folder resumes from that checkpoint.
"""
