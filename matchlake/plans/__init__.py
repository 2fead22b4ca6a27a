"""Jobs: the versioned warehouse, loads, analytics and reports."""
