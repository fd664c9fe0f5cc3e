"""Operators for preparing text corpora: extraction, filtering, deduplication, tokenising.

Every operator takes DataFrames and returns DataFrames; ``gamelens.llm.jobs`` applies them
to the tables of a data folder.
"""
