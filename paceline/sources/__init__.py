"""Schemas, table readers, page parsers and sinks."""
