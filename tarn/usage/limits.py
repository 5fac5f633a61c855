"""Resource limits configured in the clusters' resource manager."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Queue:
    guaranteed_pct: int
    max_vcores: int
    max_master_pct: int


# Container size limits and per-queue settings: guaranteed share of cluster capacity, maximum
# vcores per container, and maximum share for application masters.
MIN_MEMORY_MB = 256
MAX_MEMORY_MB = 2048
MAX_VCORES = 4
DEFAULT_QUEUE = "default"
QUEUES = {
    DEFAULT_QUEUE: Queue(guaranteed_pct=0, max_vcores=MAX_VCORES, max_master_pct=50),
    "spring": Queue(guaranteed_pct=50, max_vcores=2, max_master_pct=20),
    "jupyter": Queue(guaranteed_pct=50, max_vcores=MAX_VCORES, max_master_pct=50),
}
# Maximum concurrent applications per cluster (split across queues by guaranteed share), and
# the multiple of a queue's guaranteed share that a single user may consume.
MAX_APPLICATIONS = 10_000
USER_LIMIT_FACTOR = 1
