"""Spatial analysis of neighbouring stations, limited to those with a unique id and coordinates."""
