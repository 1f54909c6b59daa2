"""Table readers, fixed schemas and the event message decoder."""
