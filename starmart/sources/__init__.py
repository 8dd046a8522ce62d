"""Readers for the raw inputs: rating manifest and lines, title bytes, text files."""
