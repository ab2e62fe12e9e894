"""Inputs and outputs: schemas, readers, feed parsing, files, tables and model storage."""
