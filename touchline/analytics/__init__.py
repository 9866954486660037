"""Reports and ratings over the staged matches and events."""
