"""Storage layer: the result tables, the typed archives and the dashboard's JSON exports."""
