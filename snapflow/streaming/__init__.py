"""Structured Streaming jobs over an arriving landing log.

Every job reads a folder that receives new files, keeps its progress in a checkpoint folder
and writes idempotently, so a stopped job restarted on the same folders continues where it
stopped, with each input counted once.
"""
