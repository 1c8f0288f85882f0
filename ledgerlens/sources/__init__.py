"""Reading sales drops, request logs and saved views, and writing reports out."""
