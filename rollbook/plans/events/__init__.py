"""JSON event payload validation and version history."""
