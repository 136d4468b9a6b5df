"""Named queries over a folder of dump tables, and the jobs that write results."""
