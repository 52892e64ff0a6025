"""Table schemas and readers, and decoding of landed API pages."""

from cadence.sources.tables import KEYS, SCHEMAS, Library, read_stream, read_table

__all__ = ["KEYS", "SCHEMAS", "Library", "read_stream", "read_table"]
