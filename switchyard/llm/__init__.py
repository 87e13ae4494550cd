"""Preparing training text at scale: duplicates, privacy, toxicity, mixing, packing, archives.

Every operator takes and returns DataFrames. Column names are arguments, other
columns of the input are ignored unless an operator says that it keeps them.
"""
