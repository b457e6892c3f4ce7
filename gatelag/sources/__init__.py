"""Reading and writing: table schemas, input folders, output tables and the shared working folder."""
