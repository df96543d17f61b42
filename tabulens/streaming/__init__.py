"""Structured Streaming jobs that incrementally update tables as files arrive in a folder.

Each run processes all available data and then stops. Checkpoints are stored with the output, so
the next run, whether scheduled or after an interruption, neither loses nor duplicates rows.
"""
