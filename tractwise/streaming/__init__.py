"""Structured Streaming jobs that process files as they arrive in input folders.

Each ``start_*`` function returns the running query and stores its checkpoint alongside its output,
so restarting with the same output folder resumes from that checkpoint. A matching ``read_*``
function returns the current result.
"""
