"""Jobs that evaluate an area's rent relative to its nearby venues."""
