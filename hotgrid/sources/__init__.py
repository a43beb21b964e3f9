"""Readers for the input tables and delivered text files, and the text and table sinks."""
