"""Generic DataFrame operators that Spark lacks, or whose built-in versions fail on skewed data.

They contain no air quality logic. Each tolerates a hot key with a third of all rows without
requiring any single task to hold all of that key's rows.
"""
