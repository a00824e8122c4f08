"""DataFrame operators of the audience workload."""
