"""Data sources and sinks: feeds, warehouse tables, exports and scratch storage."""
