"""Output writers. They never delete data: a rerun writes a new version and then points readers to it."""
