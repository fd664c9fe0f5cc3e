"""Structured Streaming jobs over the catalogue and the crawl feed.

Every job keeps its progress in a checkpoint folder and writes through a sink that
makes a replayed micro-batch harmless, so a job stopped at any point and started
again with the same folders ends with the same table.
"""
