"""Storage for intermediate tables, persistent tables that survive restarts, and text exports."""
