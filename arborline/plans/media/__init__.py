"""Species images from the media service."""
