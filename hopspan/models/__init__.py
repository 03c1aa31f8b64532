"""Machine learning models built on graph neighborhood features."""
