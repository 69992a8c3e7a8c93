"""The batch jobs: layer builds, reports, audits and analyses."""
