"""Sources: the recorded tables, the topic as a stream, and the REST API."""
