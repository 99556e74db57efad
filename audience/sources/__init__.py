"""Reading the typed tables and delivered text files, and writing prediction files."""
