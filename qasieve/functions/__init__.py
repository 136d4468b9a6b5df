"""Column functions: HTML entity decoding, tag parsing, link and key helpers."""
