"""Table readers, CSV input and output, manifest text parsing."""
