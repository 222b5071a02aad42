"""Reading landed topics, collections and text files, and writing the sinks."""
