"""Reports on the stored trips, by time, location, route and fare."""
