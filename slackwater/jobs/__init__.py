"""End-to-end jobs, each with its own CLI: ``python -m slackwater.jobs.<name> --help``."""
