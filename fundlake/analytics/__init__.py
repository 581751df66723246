"""Performance, risk, flow and market analytics on the warehouse tables."""
