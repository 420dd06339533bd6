"""Build, update and publish the release: a map index, one document per tree, and images."""
