"""DataFrame operators the reports are built from: filters, measures, ranking, calendars, windows."""
