"""DataFrame operators that Spark lacks, or whose naive implementation fails on skewed keys.

Every operator assumes that a single hot key may account for a large fraction of all rows.
"""
