"""Training-data operators over document, page and label tables."""
