"""Data I/O: explicit schemas, file formats and atomic directory writes."""
