"""Text corpus preprocessing for language model training. Not imported elsewhere in the library."""
