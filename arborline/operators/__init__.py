"""Generic DataFrame operators with no tree-specific logic. Results stay exact under key or spatial skew."""
