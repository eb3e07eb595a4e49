"""Preparing documents for language-model training: sharding, filtering, deduplication, mixing and packing."""
