"""Jobs that read and write data folders, run by a scheduler or from the command line."""
