"""Security log analysis for the campus databases: audit trail, permissions and objects."""
