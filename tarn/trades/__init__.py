"""Process trade files from the raw zone into the processed zone."""
