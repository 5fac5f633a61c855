"""Models fitted to the clusters' own records, for prediction and capacity planning."""
