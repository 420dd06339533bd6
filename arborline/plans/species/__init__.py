"""Species sheet lookups, consistency checks against the inventory, and forest composition metrics."""
