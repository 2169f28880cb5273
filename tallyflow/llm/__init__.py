"""Preparing text corpora for model training: cleaning, deduplication, packing and storage.

Every operator takes and returns DataFrames.  ``queries`` applies them to a
folder of tables with production settings.
"""
