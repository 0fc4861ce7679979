"""Income study definitions: survey codebook, row filters, model terms and model settings."""
