"""Jobs that convert orders to run sheets and keep them up to date."""
