"""Customer segmentation methods and cluster validity indices."""
