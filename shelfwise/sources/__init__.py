"""Feed readers, typed ingestion and output sinks."""
