"""Preparing text collections for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies each one to the
stored tables with production settings.
"""
