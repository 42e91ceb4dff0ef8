"""Jobs: read the app's tables under a root folder, run operators, write result tables."""
