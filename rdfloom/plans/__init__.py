"""End-to-end batch jobs over a folder of source tables, one function per job."""
