"""Structured Streaming jobs that update tables incrementally as orders arrive.

Orders can arrive arbitrarily late and a correction can change any past week, so a watermark
cannot bound the state of these jobs. State is persisted in tables instead of executor memory,
and each micro-batch writes only its changes.
"""
