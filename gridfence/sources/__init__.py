"""Data I/O: declared input schemas, versioned tables, CSV exports and scratch space."""
