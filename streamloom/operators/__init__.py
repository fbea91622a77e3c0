"""DataFrame operators shared by the jobs: ordered scans, interval counts,
record identity, landing order and size-checked broadcasts."""
