"""Storage layer: scratch folders, warehouse tables and incrementally loaded batch tables."""
