"""Features and models for listing closure prediction, price estimation and market segmentation."""
