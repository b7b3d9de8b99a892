"""Table readers, CSV scans and sinks, and catalog tables."""
