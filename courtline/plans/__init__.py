"""Jobs: each ``run_*`` function takes a session and a folder of input tables."""
