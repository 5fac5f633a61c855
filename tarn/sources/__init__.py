"""Data sources and sinks: explicit schemas, file formats, databases and versioned directories."""
