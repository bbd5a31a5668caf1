"""Reading and writing tables and document collections."""
