"""Jobs that load a feed from its source into a published table."""
