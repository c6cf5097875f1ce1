"""Jobs that write data: the three layers, the pipeline that runs them, and their incremental updates."""
