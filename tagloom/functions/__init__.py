"""Column functions: URL building and rewriting, score formatting, text normalisation and words."""
