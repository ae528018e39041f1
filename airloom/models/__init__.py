"""Models trained on the readings. Each is fitted on all eligible rows, without sampling."""
