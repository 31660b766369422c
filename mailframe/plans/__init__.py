"""Jobs: each reads the tables of one folder and composes operators into a result DataFrame."""
