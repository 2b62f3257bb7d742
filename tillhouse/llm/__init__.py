"""Text preprocessing for language-model training: filtering, extraction, deduplication, mixing and packing.

The rest of Tillhouse does not depend on this package.
"""
