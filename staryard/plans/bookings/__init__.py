"""The flight and hotel booking star schema: staging, dimensions, facts, checks, analytics."""
