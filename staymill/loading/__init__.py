"""Write operations for the warehouse tables."""
