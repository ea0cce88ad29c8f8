"""Table schemas, readers, feed flattening, typed records and sinks."""
