"""Table and file sinks. All writes are atomic."""
