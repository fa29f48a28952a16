"""Report plans built from the operators: batch reports, writing pipelines,
staging-folder jobs, incremental merges and approximate reports."""
