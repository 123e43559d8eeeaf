"""Structured Streaming jobs over provider files and updates.

Each function takes streaming DataFrames and a directory for its checkpoint and tables, and returns a
``DataStreamWriter``. Set a trigger and start it, or pass it to ``store.run_available_now``. A job
restarted with the same directory resumes from its checkpoint. No watermarks are used, because updates
must be processed no matter how late they arrive.
"""
