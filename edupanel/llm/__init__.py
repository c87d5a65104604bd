"""Preparation of training text: language, duplicates, extraction, mixing, packing and output."""
