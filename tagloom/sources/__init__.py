"""Readers for the input tables and for raw files (images, audio, label files, web pages)."""
