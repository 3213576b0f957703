"""Named jobs that read an archive folder and return a DataFrame."""
