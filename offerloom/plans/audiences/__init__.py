"""Campaign audience selection: list washing, offers, random splits, seed rows and publication."""
