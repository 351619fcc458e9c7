"""Text preprocessing for language model training: filtering, deduplication, scrubbing, mixing and tokenisation.

Nothing else in ledgerloom depends on this package.
"""
