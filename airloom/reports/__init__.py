"""Reports on the readings and their labels, by station, area and time."""
