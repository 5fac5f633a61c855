"""Storage health analysis based on captured reports, block inventories and heartbeats."""
