"""Report plans: the dashboard's reports and their bulk, audit and per-view variants."""
