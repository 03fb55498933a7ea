"""Preparation of training text: scoring, deduplication, mixing and packing of documents."""
