"""Preparing text, pages and vectors as training data: language identification, duplicate
removal, source mixing, packing, extraction, filtering, privacy and vector search.

Every operator takes and returns DataFrames. The modules are independent of the trade jobs;
only the general staging helper of :mod:`tradeledger.sources` is shared. ``queries`` holds the
ready-made jobs over a folder of tables.
"""
