"""LLM training data preparation: cleaning, counting, packing and sharding.

Nothing else in the library depends on this subpackage.
"""
