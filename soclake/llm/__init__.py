"""Preparing text corpora for language-model training: language ID, copies, mixing, packing, scans.

Operators take DataFrames and name their columns by argument; ``queries`` applies them to the stored tables.
"""
