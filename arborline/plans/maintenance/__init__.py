"""Planning for pruning and replanting work."""
