"""Streaming versions of the analyses over arriving landing files."""
