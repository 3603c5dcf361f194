"""Star schema tables and the jobs that build them from the raw inputs."""
