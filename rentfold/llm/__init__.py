"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

The operators take DataFrames and read only their documented columns, so extra columns never cause
name collisions. `rentfold.llm.queries` applies each operator to a data directory.
"""
