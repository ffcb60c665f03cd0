"""Table readers, file scans, decoders and sinks."""
