"""Jobs that use a relational database to read the source tables and store the board."""
