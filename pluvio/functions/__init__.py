"""Column expressions: time parsing, calendar encodings, gates and losses."""
