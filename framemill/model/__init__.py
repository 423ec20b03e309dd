"""Frame classifier training and inference."""
