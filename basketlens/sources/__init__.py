"""Readers for the invoice and customer tables, CSV text parsers and CSV sinks."""
