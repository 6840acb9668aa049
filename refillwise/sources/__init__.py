"""Readers for the order-line, article, molecule and export tables, and sinks."""
