"""Run user-defined code on tables: UDFs, external programs and notebook-style analyses."""
