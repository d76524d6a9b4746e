"""DataFrame operators: windows, rankings, joins, running scans, state and layout."""
