"""Models trained on warehouse data. All training and inference run on the cluster."""
