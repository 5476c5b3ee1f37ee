"""Training-data operators: tokens, shards, fingerprints, filters, extraction, packing and vector search.

Each module holds one operator that takes and returns DataFrames. ``queries``
applies them to the tables of a store; nothing else in the library imports
this subpackage.
"""
