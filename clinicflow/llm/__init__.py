"""Text preprocessing for language-model training: cleaning, deduplication, sharding and packing.

Nothing else in the library depends on this package.
"""
